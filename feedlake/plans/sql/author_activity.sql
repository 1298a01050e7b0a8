-- uses: latest
SELECT author_id, count(*) AS posts, count(nullif(reply_to_id, '')) AS replies,
    count(*) FILTER (list_contains(tags, 'retweet')) AS retweets,
    count(*) FILTER (list_contains(tags, 'quote')) AS quotes,
    count(*) FILTER (list_contains(tags, 'article')) AS articles,
    sum(coalesce(favorite_count, 0))::BIGINT AS likes,
    count(*) FILTER (tweet_id IN (SELECT tweet_id FROM sightings WHERE tweet_source = 'timeline')) AS followed_posts,
    count(DISTINCT publish_timestamp // 86400) FILTER (publish_timestamp > 0) AS active_days
FROM latest
WHERE author IS NOT NULL
GROUP BY author_id
