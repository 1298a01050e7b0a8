-- uses: sightings
SELECT url, count(DISTINCT tweet_id) AS posts,
    count(DISTINCT author_id) FILTER (author_id NOT IN ('', 'unknown')) AS authors,
    first(tweet_id ORDER BY created_at NULLS LAST, row_id) AS first_tweet_id, min(created_at) AS first_seen_at
FROM (SELECT *, unnest(media) AS url FROM sightings)
WHERE url <> ''
GROUP BY url
