-- uses: single_results as raw_results, records
SELECT doc_id AS result_id, path, retweet_tweet_id, text FROM records
