-- uses: parse_service_log
WITH assigned AS (
    SELECT *,
        count(*) FILTER (message LIKE 'Fetching timeline%') OVER (PARTITION BY run_id ORDER BY line_no) AS cycle_no,
        regexp_extract(message, '^Details done: (\d{1,9}) fetched, (\d{1,9}) skipped', ['fetched', 'skipped']) AS done
    FROM parse_service_log
)
SELECT run_id, min(line_no) AS line_no, arg_min(logged_at, line_no) AS started_at,
    coalesce(sum(try_cast(regexp_extract(message, '^Parsed (\d{1,9}) tweets', 1) AS INT)), 0)::BIGINT AS parsed,
    coalesce(sum(try_cast(regexp_extract(message, '^Inserted (\d{1,9}) entries', 1) AS INT)), 0)::BIGINT AS inserted,
    coalesce(sum(try_cast(done.fetched AS INT)), 0)::BIGINT AS fetched,
    coalesce(sum(try_cast(done.skipped AS INT)), 0)::BIGINT AS skipped,
    count(*) FILTER (message LIKE 'Error adding entries%') AS lost_inserts,
    count(*) FILTER (level = 'ERROR') AS errors
FROM assigned
WHERE cycle_no > 0
GROUP BY run_id, cycle_no
