-- uses: parse_service_log
WITH assigned AS (
    SELECT *, max(line_no) FILTER (message LIKE 'Fetching timeline%' OR message LIKE 'Fetching detail for %')
        OVER (PARTITION BY run_id ORDER BY line_no) AS fetch_no
    FROM parse_service_log
), results AS (
    SELECT run_id, fetch_no AS line_no,
        arg_max(regexp_extract(message, '\| status=(\d{3})', 1), assigned.line_no)
            FILTER (message LIKE 'Request %') AS status,
        try_cast(status AS INT) AS last_status,
        CASE WHEN bool_or(message LIKE 'Error adding entries%') THEN 'insert_lost'
            WHEN bool_or(message LIKE 'Inserted %') THEN 'stored'
            WHEN status IS NULL THEN 'unfinished'
            WHEN last_status < 400 THEN 'nothing_stored'
            ELSE 'request_failed' END AS outcome
    FROM assigned
    GROUP BY run_id, fetch_no
), fetches AS (
    SELECT run_id, line_no, collector_id, if(message LIKE 'Fetching timeline%', 'timeline', 'detail') AS kind,
        logged_at AS started_at, if(kind = 'detail', nullif(message[21:], ''), NULL) AS focal_id, last_status, outcome
    FROM results
    JOIN parse_service_log USING (run_id, line_no)
    JOIN (SELECT DISTINCT run_id, line_no, collector_id FROM service_log) USING (run_id, line_no)
)
SELECT *, (
    SELECT min(later.started_at) FROM fetches AS later
    WHERE own.outcome <> 'stored' AND later.outcome = 'stored' AND later.kind = own.kind
        AND later.started_at > own.started_at
        AND if(own.kind = 'timeline', later.collector_id = own.collector_id, later.focal_id = own.focal_id)
) AS recovered_at
FROM fetches AS own
