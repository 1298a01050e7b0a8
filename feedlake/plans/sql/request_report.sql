-- uses: attempts
SELECT endpoint, CASE
    WHEN status_code = 429 THEN 'rate_limited' WHEN status_code = 503 THEN 'unavailable'
    WHEN status_code < 400 THEN 'ok' ELSE 'error'
END AS outcome, count(*) AS attempts, count(DISTINCT request_id) AS requests,
    sum(duration_s) AS total_seconds, max(duration_s) AS max_seconds, sum(size_bytes) / 1024 AS total_kb
FROM attempts
GROUP BY ALL
