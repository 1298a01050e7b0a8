-- uses: latest
WITH RECURSIVE continuations AS (
    SELECT reply.tweet_id AS child, parent.tweet_id AS parent
    FROM latest AS reply
    JOIN latest AS parent ON parent.tweet_id = nullif(reply.reply_to_id, '') AND parent.author = reply.author
), walk AS (
    SELECT tweet_id, tweet_id AS head_id, 0 AS depth FROM latest WHERE tweet_id NOT IN (SELECT child FROM continuations)
    UNION ALL
    SELECT child, head_id, depth + 1 FROM walk JOIN continuations ON parent = tweet_id
)
SELECT head_id, author_id, count(*) AS posts, string_agg(coalesce(text, ''), E'\n\n' ORDER BY depth, tweet_id) AS text
FROM walk JOIN latest USING (tweet_id)
GROUP BY head_id, author_id
HAVING count(*) >= 2
