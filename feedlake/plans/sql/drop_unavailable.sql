-- uses: single_results as raw_results, judged
SELECT doc_id AS result_id, id, top_source AS tweet_source, received_at FROM judged WHERE status = 'ok'
