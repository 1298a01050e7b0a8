-- uses: sightings
WITH links AS (
    SELECT tweet_id, created_at, unnest([reply_to_id, quote_tweet_id, retweet_tweet_id]) AS missing_id,
        unnest(['reply', 'quote', 'retweet']) AS kind
    FROM sightings
)
SELECT missing_id, count(DISTINCT tweet_id) FILTER (kind = 'reply') AS replies,
    count(DISTINCT tweet_id) FILTER (kind = 'quote') AS quotes,
    count(DISTINCT tweet_id) FILTER (kind = 'retweet') AS retweets,
    min(created_at) AS first_linked_at
FROM links
WHERE missing_id <> '' AND missing_id NOT IN (SELECT tweet_id FROM catalogue)
GROUP BY missing_id
