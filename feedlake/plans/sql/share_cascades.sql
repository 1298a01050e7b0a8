-- uses: latest
WITH RECURSIVE walk AS (
    SELECT tweet_id, author, shared AS origin_id, 1::BIGINT AS depth
    FROM latest WHERE shared NOT IN (SELECT tweet_id FROM latest WHERE shared IS NOT NULL) AND shared IS NOT NULL
    UNION ALL
    SELECT latest.tweet_id, latest.author, origin_id, depth + 1 FROM walk JOIN latest ON shared = walk.tweet_id
)
SELECT origin_id, count(*) AS shares, count(*) FILTER (depth = 1) AS direct_shares, max(depth) AS max_depth,
    count(DISTINCT author) AS sharers
FROM walk
GROUP BY origin_id
