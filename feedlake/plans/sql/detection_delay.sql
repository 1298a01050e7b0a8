-- uses: sightings
WITH firsts AS (
    SELECT timezone('UTC', created_at)::DATE AS day, epoch_us(created_at) // 1000000 - publish_timestamp AS delay
    FROM sightings
    WHERE tweet_source IN ('timeline', 'timeline_conversation') AND created_at IS NOT NULL AND publish_timestamp > 0
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY created_at, row_id) = 1
)
SELECT day, posts, mean_seconds, delays[(posts * 50 + 99) // 100] AS p50_seconds,
    delays[(posts * 90 + 99) // 100] AS p90_seconds, delays[(posts * 99 + 99) // 100] AS p99_seconds
FROM (
    SELECT day, count(*) AS posts, avg(delay) AS mean_seconds, list(delay ORDER BY delay) AS delays
    FROM firsts GROUP BY day
)
