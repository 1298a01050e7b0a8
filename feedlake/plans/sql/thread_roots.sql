-- Walks down from every top, so posts in or below a loop are never reached.
-- uses: latest
WITH RECURSIVE walk AS (
    SELECT tweet_id, tweet_id AS root_id, 0::BIGINT AS depth, 'complete' AS status
    FROM latest WHERE coalesce(reply_to_id, '') = ''
    UNION ALL
    SELECT tweet_id, reply_to_id, 1, 'missing_root'
    FROM latest WHERE reply_to_id <> '' AND reply_to_id NOT IN (SELECT tweet_id FROM latest)
    UNION ALL
    SELECT latest.tweet_id, root_id, depth + 1, status FROM walk JOIN latest ON nullif(reply_to_id, '') = walk.tweet_id
)
SELECT tweet_id, root_id, depth, coalesce(status, 'loop') AS status FROM latest LEFT JOIN walk USING (tweet_id)
