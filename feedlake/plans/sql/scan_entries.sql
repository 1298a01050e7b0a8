-- uses: saved_results as raw_results, records, summarised
SELECT doc_id AS file_name, seq, id, tweet_source, summary FROM summarised
