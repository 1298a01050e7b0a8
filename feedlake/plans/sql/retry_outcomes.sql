-- uses: attempts
SELECT request_id, count(*) OVER request AS attempts, status_code AS last_status, CASE
    WHEN status_code < 400 THEN 'ok' WHEN attempt < 3 THEN 'unfinished'
    WHEN status_code IN (429, 503) THEN 'gave_up' ELSE 'failed'
END AS outcome, (sum(CASE
    WHEN status_code = 429 THEN 5 * attempt WHEN status_code = 503 THEN 10 * attempt
    WHEN coalesce(status_code, 400) >= 400 AND attempt < 3 THEN 2 ELSE 0
END) OVER request)::BIGINT AS backoff_seconds
FROM attempts
WINDOW request AS (PARTITION BY request_id)
QUALIFY attempt = max(attempt) OVER request
