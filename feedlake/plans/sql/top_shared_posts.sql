-- uses: latest
WITH shares AS (
    SELECT DATE '1970-01-01' + (publish_timestamp // 86400)::INT AS day, shared AS target_id,
        count(nullif(retweet_tweet_id, '')) AS retweets, count(*) - retweets AS quotes
    FROM latest
    WHERE publish_timestamp > 0 AND shared IS NOT NULL
    GROUP BY day, target_id
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY retweets + quotes DESC, target_id))::INT AS place,
    target_id, retweets, quotes
FROM shares
QUALIFY place <= 10
