-- uses: single_results as raw_results, nodes
SELECT doc_id AS result_id, path, seq, id, tweet_source FROM nodes
