-- uses: sightings
WITH used AS (
    SELECT *, min(source_instance) OVER post = max(source_instance) OVER post AS is_exclusive,
        row_number() OVER (post ORDER BY created_at NULLS LAST, row_id) = 1 AS is_first
    FROM sightings
    WHERE source_instance IS NOT NULL
    WINDOW post AS (PARTITION BY tweet_id)
)
SELECT source_instance, count(*) AS sightings, count(DISTINCT tweet_id) AS posts,
    count(DISTINCT tweet_id) FILTER (is_exclusive) AS exclusive_posts, count(*) FILTER (is_first) AS first_posts,
    count(DISTINCT tweet_id) / (SELECT count(DISTINCT tweet_id) FROM used) AS coverage
FROM used
GROUP BY source_instance
