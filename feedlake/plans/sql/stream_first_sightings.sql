-- uses: sightings
SELECT tweet_id, row_id, created_at AS first_seen_at, source_instance, tweet_source,
    count(*) OVER (PARTITION BY tweet_id) AS sightings
FROM sightings
WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY created_at, row_id) = 1
