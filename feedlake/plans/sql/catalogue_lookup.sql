-- uses: sightings
SELECT row_id, tweet_id, created_at, tweet_source, author_handle, favorite_count, source_instance
FROM sightings
WHERE tweet_id IN (SELECT tweet_id FROM post_lookups)
