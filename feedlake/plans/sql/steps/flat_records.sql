-- uses: records
SELECT doc_id, place, path, seq, id, text, author_id, author_handle, author_name, publish_timestamp, received_timestamp,
    coalesce(array_to_string(media, ' '), '') AS media, reply_to_id, quote_tweet_id, retweet_tweet_id,
    coalesce(array_to_string(tags, ','), '') AS tags, tweet_source, engagement.*,
    retweet_tweet_id AS retweeted_status_id
FROM records
