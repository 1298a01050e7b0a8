-- uses: latest
SELECT own.tweet_id, own.text, nullif(own.reply_to_id, '') AS reply_to_id,
    parent.author_id AS parent_author_id, parent.text AS parent_text, nullif(own.quote_tweet_id, '') AS quote_tweet_id,
    quoted.author_id AS quoted_author_id, quoted.text AS quoted_text
FROM latest AS own
LEFT JOIN latest AS parent ON parent.tweet_id = nullif(own.reply_to_id, '')
LEFT JOIN latest AS quoted ON quoted.tweet_id = nullif(own.quote_tweet_id, '')
WHERE own.reply_to_id <> '' OR own.quote_tweet_id <> ''
