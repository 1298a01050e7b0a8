-- What compaction must leave as it is: each hour's rows and posts, for followers and readers alike.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS hour_start,
    count(*) AS rows_streamed, count(*) AS rows_visible, count(DISTINCT tweet_id) AS posts_visible
FROM catalogue
GROUP BY hour_start
