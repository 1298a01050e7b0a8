-- uses: judged
WITH RECURSIVE tree AS (
    SELECT doc_id, place, received_at, '' AS path, top_source AS tweet_source, post FROM judged WHERE status = 'ok'
    UNION ALL
    SELECT doc_id, place, received_at, path || step, source, post -> location
    FROM tree, (VALUES
        ('r', 'retweet', '$.legacy.retweeted_status_result.result'), ('q', 'quote', '$.quoted_status_result.result')
    ) AS steps (step, source, location)
    WHERE (post -> location ->> '__typename') = 'Tweet' AND (post -> location ->> '$.legacy.id_str') <> ''
)
SELECT *, post ->> '$.legacy.id_str' AS id,
    (row_number() OVER (PARTITION BY doc_id ORDER BY place, translate(path, 'rq', '02') || '1') - 1)::INT AS seq
FROM tree
