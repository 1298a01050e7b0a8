-- uses: latest, import_catalogue_dump
WITH both_sites AS (
    SELECT *, false AS is_source FROM latest
    UNION ALL BY NAME
    SELECT *, true AS is_source FROM import_catalogue_dump WHERE status = 'ok'
)
SELECT tweet_id,
    CASE WHEN NOT is_source THEN 'kept' WHEN bool_and(is_source) OVER post THEN 'inserted' ELSE 'updated' END AS action,
    text, tweet_source, favorite_count, source_instance, created_at
FROM both_sites
WINDOW post AS (PARTITION BY tweet_id)
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY created_at DESC NULLS LAST, is_source, row_id DESC) = 1
