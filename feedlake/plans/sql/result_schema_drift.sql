WITH RECURSIVE walk AS (
    SELECT result_id, received_at, NULL::VARCHAR AS path, value
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS value FROM post_results)
    WHERE json_type(value) = 'OBJECT'
    UNION ALL
    SELECT result_id, received_at, if(name IS NULL, path || '[]', concat_ws('.', path, name)), child
    FROM (
        SELECT *, unnest(json_keys(value)) AS name,
            unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS child
        FROM walk
    )
)
SELECT path, CASE
    WHEN json_type(value) = 'VARCHAR' THEN 'string'
    WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    ELSE lower(json_type(value))
END AS json_type, count(DISTINCT result_id) AS results,
    min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM walk
WHERE path IS NOT NULL
GROUP BY ALL
