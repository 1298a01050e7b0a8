WITH parsed AS (
    SELECT DISTINCT id, tweet_id, created_at,
        CASE WHEN json_valid(tweet_data) THEN tweet_data END AS post,
        CASE WHEN json_valid(machine_data) THEN machine_data END AS machine
    FROM catalogue_dump
), checked AS (
    SELECT *, CASE
        WHEN json_type(post) IS DISTINCT FROM 'OBJECT' THEN 'bad_tweet_data'
        WHEN json_type(machine) IS DISTINCT FROM 'OBJECT' THEN 'bad_machine_data'
        WHEN (post ->> 'id') IS DISTINCT FROM tweet_id THEN 'id_mismatch'
        ELSE 'ok'
    END AS status, if(status = 'ok', post, NULL) AS good
    FROM parsed
)
SELECT id AS row_id, status, tweet_id, created_at, good ->> 'text' AS text,
    trunc((good ->> 'publish_timestamp')::DOUBLE)::BIGINT AS publish_timestamp,
    good ->> 'tweet_source' AS tweet_source,
    (good ->> '$.metadata.favorite_count')::BIGINT AS favorite_count,
    if(status = 'ok', machine ->> 'source_instance', NULL) AS source_instance
FROM checked
