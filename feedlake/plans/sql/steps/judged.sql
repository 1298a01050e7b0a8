-- Unwraps and judges whatever the query has named `raw_results`.
SELECT *, coalesce(json_type(result, '$.tweet') <> 'NULL', false) AS was_wrapped,
    CASE WHEN was_wrapped THEN result -> '$.tweet' ELSE result END AS post,
    nullif(post ->> '$.legacy.id_str', '') AS id,
    CASE
        WHEN json_type(result) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN id IS NOT NULL THEN 'ok'
        WHEN len(json_keys(post, '$.legacy')) > 0 THEN 'no_id'
        WHEN (post ->> '__typename') = 'TweetUnavailable' THEN 'unavailable'
        WHEN (post ->> '__typename') = 'TweetTombstone' THEN 'tombstone'
        ELSE 'no_legacy'
    END AS status
FROM raw_results
