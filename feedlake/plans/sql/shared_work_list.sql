-- uses: detail_candidates, union_sightings, sightings
WITH details AS (
    SELECT tweet_id AS candidate_id, max(created_at) AS last_detail_at
    FROM (
        SELECT tweet_id, tweet_source, created_at FROM sightings
        UNION ALL
        SELECT tweet_id, tweet_source, created_at FROM union_sightings
    )
    WHERE tweet_source = 'detail'
    GROUP BY tweet_id
), requested AS (
    SELECT *, coalesce(epoch_us(requested_at) - epoch_us(last_detail_at) >= 72 * 3600e6, true) AS is_open
    FROM detail_candidates
    JOIN (SELECT DISTINCT response_id, source_instance FROM responses) USING (response_id)
    LEFT JOIN details USING (candidate_id)
)
SELECT candidate_id, count(*) AS requests, last_detail_at, count(*) FILTER (is_open) AS open_requests,
    min(requested_at) FILTER (is_open) AS due_since,
    first(source_instance ORDER BY requested_at, response_id) FILTER (is_open) AS due_instance
FROM requested
GROUP BY candidate_id, last_detail_at
