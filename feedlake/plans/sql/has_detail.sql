SELECT lookup_id, coalesce(max(created_at) > asked_at - INTERVAL 72 HOURS, false) AS has_detail,
    max(created_at) AS last_detail_at
FROM post_lookups
LEFT JOIN (FROM catalogue WHERE tweet_data.tweet_source = 'detail') AS details
    ON details.tweet_id = post_lookups.tweet_id AND created_at <= asked_at
GROUP BY lookup_id, asked_at
