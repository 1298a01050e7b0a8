WITH cleaned AS (
    SELECT collector_id, trim(regexp_replace(
        COLUMNS('machine_id|account_name'), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '"''')
    FROM collectors
)
SELECT result_id, coalesce(machine_id, 'unknown') || '-' || nullif(account_name, '') AS source_instance,
    epoch_us(received_at) / 1e6 AS ingested_at
FROM post_results LEFT JOIN cleaned USING (collector_id)
