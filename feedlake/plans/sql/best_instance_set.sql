-- uses: sightings
WITH RECURSIVE witnesses AS (
    SELECT list(DISTINCT source_instance) AS instances
    FROM sightings
    WHERE source_instance IS NOT NULL AND tweet_source IN ('timeline', 'timeline_conversation')
    GROUP BY tweet_id
), greedy AS (
    SELECT []::VARCHAR[] AS chosen, 0::BIGINT AS new_posts
    UNION ALL (
        SELECT list_append(chosen, name), count(*)
        FROM (SELECT chosen, unnest(instances) AS name FROM greedy, witnesses WHERE NOT list_has_any(instances, chosen))
        WHERE len(chosen) < 10
        GROUP BY chosen, name
        ORDER BY count(*) DESC, name
        LIMIT 1
    )
)
SELECT len(chosen)::INT AS step, chosen[-1] AS source_instance, new_posts,
    (sum(new_posts) OVER (ORDER BY len(chosen)))::BIGINT AS covered_posts
FROM greedy
WHERE len(chosen) > 0
