-- uses: sightings
SELECT * EXCLUDE (tweet_id, created_at, source_instance, ingested_at) REPLACE (
    if(media IS NULL, NULL, coalesce(array_to_string(media, ' '), '')) AS media,
    if(tags IS NULL, NULL, coalesce(array_to_string(tags, ','), '')) AS tags)
FROM sightings
