-- uses: thread_roots
SELECT root_id, min(depth) = 0 AS root_stored, count(*) AS posts, max(depth) AS max_depth,
    count(DISTINCT author) AS authors,
    sum(coalesce(favorite_count, 0))::BIGINT AS likes,
    max(publish_timestamp) - min(publish_timestamp) FILTER (publish_timestamp > 0) AS span_seconds
FROM thread_roots JOIN latest USING (tweet_id)
WHERE status <> 'loop'
GROUP BY root_id
HAVING max_depth >= 1
