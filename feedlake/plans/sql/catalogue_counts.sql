-- uses: sightings
SELECT source_instance, timezone('UTC', created_at)::DATE AS day, count(*) AS rows_inserted,
    count(*) FILTER (tweet_source = 'detail') AS detail_rows,
    greatest(count(DISTINCT created_at), 1) AS batches,
    max(batch_rows) AS largest_batch,
    count(*) FILTER (created_at < TIMESTAMPTZ '2026-03-05 12:00:00+00') AS rows_expired
FROM (SELECT *, count(*) OVER (PARTITION BY source_instance, created_at) AS batch_rows FROM sightings)
GROUP BY ALL
