-- uses: latest
WITH links AS (
    SELECT author, 'retweet' AS kind, retweet_tweet_id AS target FROM latest
    UNION ALL
    SELECT author, unnest(['reply', 'quote']), unnest([reply_to_id, quote_tweet_id])
    FROM latest WHERE coalesce(retweet_tweet_id, '') = ''
)
SELECT links.author AS from_author, latest.author AS to_author, count(*) FILTER (kind = 'reply') AS replies,
    count(*) FILTER (kind = 'quote') AS quotes, count(*) FILTER (kind = 'retweet') AS retweets, count(*) AS weight
FROM links JOIN latest ON tweet_id = nullif(target, '') AND links.author <> latest.author
GROUP BY ALL
