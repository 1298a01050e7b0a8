-- uses: sightings
WITH named AS (
    SELECT *, [author_handle, author_name] IS DISTINCT FROM
        lag([author_handle, author_name]) OVER (PARTITION BY author_id ORDER BY created_at, row_id) AS is_renamed
    FROM sightings
    WHERE created_at IS NOT NULL AND COLUMNS('^author_') NOT IN ('', 'unknown')
)
SELECT author_id, version_no, author_handle, author_name, min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY author_id ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM (
    SELECT *, count(*) FILTER (is_renamed) OVER (PARTITION BY author_id ORDER BY created_at, row_id) AS version_no
    FROM named
)
GROUP BY author_id, version_no, author_handle, author_name
