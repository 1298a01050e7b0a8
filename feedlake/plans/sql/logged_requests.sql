-- uses: parse_service_log
WITH requests AS (
    SELECT run_id, line_no, logged_at, split(message, ' ') AS words
    FROM parse_service_log
    WHERE message LIKE 'Request % | status=% duration=%s size=%kB'
)
SELECT run_id, line_no, collector_id, logged_at, split(words[3], '/')[-1] AS endpoint,
    split(words[5], '=')[2]::INT AS status_code,
    rtrim(split(words[6], '=')[2], 's')::DOUBLE AS duration_s,
    rtrim(split(words[7], '=')[2], 'kB')::DOUBLE AS size_kb
FROM requests JOIN (SELECT DISTINCT run_id, line_no, collector_id FROM service_log) USING (run_id, line_no)
