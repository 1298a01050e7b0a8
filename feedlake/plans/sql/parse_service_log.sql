WITH lines AS (
    SELECT DISTINCT run_id, line_no, coalesce(line, '') AS line FROM service_log
), opened AS (
    SELECT *, regexp_extract(
        line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([^ ]+) - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - (.*)',
        ['time', 'logger', 'level', 'message']
    ) AS header, timezone('UTC', try_strptime(header['time'], '%Y-%m-%d %H:%M:%S,%g')) AS logged_at
    FROM lines
), traces AS (
    SELECT run_id, record_no AS line_no, string_agg(line, chr(10) ORDER BY assigned.line_no) AS trace
    FROM (
        SELECT *, max(line_no) FILTER (logged_at IS NOT NULL) OVER (PARTITION BY run_id ORDER BY line_no) AS record_no
        FROM opened
    ) AS assigned
    WHERE logged_at IS NULL
    GROUP BY run_id, record_no
)
SELECT run_id, line_no, logged_at, header.logger, header.level, header.message, trace
FROM opened LEFT JOIN traces USING (run_id, line_no)
WHERE logged_at IS NOT NULL
