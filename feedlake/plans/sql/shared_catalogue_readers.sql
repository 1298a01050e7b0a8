-- uses: apply_retention
SELECT timezone('UTC', catalogue.created_at)::DATE AS day, count(*) AS rows_streamed, count(row_id) AS rows_visible,
    count(DISTINCT apply_retention.tweet_id) AS posts_visible
FROM catalogue LEFT JOIN apply_retention ON row_id = id
GROUP BY day
