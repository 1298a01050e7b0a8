-- uses: ingest_cycle
WITH stored AS (
    SELECT machine_data.source_instance, created_at, false AS is_new FROM catalogue
    UNION ALL
    SELECT source_instance, created_at, true FROM ingest_cycle
)
SELECT source_instance, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_inserted,
    count(*) FILTER (created_at < TIMESTAMPTZ '2026-03-29 12:00:00+00') AS rows_deleted,
    count(*) - rows_deleted AS rows_after
FROM stored
GROUP BY source_instance
