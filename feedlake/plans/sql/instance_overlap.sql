-- uses: sightings
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY source_instance) AS posts
    FROM (SELECT DISTINCT source_instance, tweet_id FROM sightings)
)
SELECT a.source_instance AS instance_a, b.source_instance AS instance_b, count(*) AS shared_posts,
    count(*) / (max(a.posts) + max(b.posts) - count(*)) AS jaccard
FROM seen AS a JOIN seen AS b ON a.tweet_id = b.tweet_id AND a.source_instance < b.source_instance
GROUP BY instance_a, instance_b
