-- uses: detail_outcomes
SELECT response_id, count(nullif(reply_to_id, '')) AS replies,
    count(*) FILTER (tags LIKE 'article%') AS articles,
    count(*) FILTER (tags LIKE '%conversation_tail') AS tails,
    coalesce(max(to_fetch + skipped), 0) AS candidates,
    coalesce(max(to_fetch), 0) AS to_fetch,
    coalesce(max(skipped), 0) AS skipped
FROM documents LEFT JOIN timeline_posts USING (response_id) LEFT JOIN detail_outcomes USING (response_id)
WHERE kind = 'timeline'
GROUP BY response_id
