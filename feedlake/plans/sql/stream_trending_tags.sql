-- uses: sightings
WITH mentions AS (
    SELECT timezone('UTC', created_at)::DATE AS day, tweet_id,
        lower(unnest(regexp_extract_all(text, '(?:^|[\t-\r ])([#$]\p{L}[\p{L}\p{Nd}_]*)', 1))) AS tag
    FROM sightings
    WHERE created_at IS NOT NULL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY posts DESC, tag))::INT AS place, tag, posts
FROM (SELECT day, tag, count(DISTINCT tweet_id) AS posts FROM mentions GROUP BY ALL)
QUALIFY place <= 10
