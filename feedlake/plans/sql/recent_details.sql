-- uses: sightings
SELECT row_id, tweet_id, source_instance, created_at
FROM sightings
WHERE tweet_source = 'detail'
    AND created_at > TIMESTAMPTZ '2026-04-01 12:00:00+00' AND created_at <= TIMESTAMPTZ '2026-04-04 12:00:00+00'
