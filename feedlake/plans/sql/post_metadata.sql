-- uses: single_results as raw_results, own_fields
SELECT doc_id AS result_id, path, engagement.*, reply_to_id, quote_tweet_id FROM own_fields
