-- uses: attempts
WITH marked AS (
    SELECT *, count(*) FILTER (status_code IS DISTINCT FROM 429) OVER in_turn AS breaks,
        min(started_at) FILTER (status_code < 400) OVER (in_turn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            AS next_success
    FROM attempts
    WINDOW in_turn AS (PARTITION BY collector_id, endpoint ORDER BY started_at, request_id, attempt)
)
SELECT collector_id, endpoint, row_number() OVER (PARTITION BY collector_id, endpoint ORDER BY breaks) AS episode_no,
    min(started_at) AS started_at, max(started_at) AS last_limited_at, count(*) AS attempts,
    min(next_success) AS recovered_at
FROM marked
WHERE status_code = 429
GROUP BY collector_id, endpoint, breaks
