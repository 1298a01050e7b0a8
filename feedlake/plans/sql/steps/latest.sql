-- Each post's latest sighting, with `author` null where it names nobody and `shared` the post that it passes on.
-- uses: sightings
SELECT *, nullif(nullif(author_id, ''), 'unknown') AS author,
    coalesce(nullif(retweet_tweet_id, ''), nullif(quote_tweet_id, '')) AS shared
FROM sightings
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY created_at DESC NULLS LAST, row_id DESC) = 1
