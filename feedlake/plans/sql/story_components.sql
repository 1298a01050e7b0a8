-- Spreads the least stored id along the links until nothing changes.
-- uses: sightings
WITH RECURSIVE links AS (
    SELECT DISTINCT *
    FROM (SELECT tweet_id AS a, unnest([reply_to_id, quote_tweet_id, retweet_tweet_id]) AS b FROM sightings)
    WHERE b <> ''
), arcs AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), labelled (node, story_id) USING KEY (node) AS (
    SELECT DISTINCT tweet_id, tweet_id FROM sightings
    UNION ALL
    SELECT b, min(changed.story_id)
    FROM labelled AS changed JOIN arcs ON a = changed.node LEFT JOIN recurring.labelled AS held ON held.node = b
    WHERE held.story_id IS NULL OR changed.story_id < held.story_id
    GROUP BY b
)
SELECT node AS tweet_id, story_id, count(*) OVER (PARTITION BY story_id) AS story_posts
FROM labelled
WHERE node IN (SELECT tweet_id FROM sightings)
