-- uses: latest
SELECT tweet_id, row_id, text, author_id, tweet_source, favorite_count, seen.* EXCLUDE (tweet_id)
FROM latest JOIN (
    SELECT tweet_id, count(*) AS sightings, min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
    FROM catalogue GROUP BY tweet_id
) AS seen USING (tweet_id)
