-- uses: sightings
SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN coalesce(author_id, '') IN ('', 'unknown') THEN 'unknown_author' END,
        CASE WHEN coalesce(author_handle, '') IN ('', 'unknown') THEN 'unknown_handle' END,
        CASE WHEN coalesce(publish_timestamp, 0) = 0 THEN 'unknown_time' END,
        CASE WHEN publish_timestamp > received_timestamp THEN 'published_after_receipt' END,
        CASE WHEN coalesce(text, '') = '' THEN 'no_text' END,
        CASE WHEN coalesce(len(tags), 0) = 0 THEN 'no_tags' END,
        CASE WHEN list_contains(tags, 'retweet') AND coalesce(retweet_tweet_id, '') = ''
            THEN 'retweet_without_link' END,
        CASE WHEN coalesce(tweet_source, '') NOT IN ('timeline', 'timeline_conversation', 'detail', 'retweet', 'quote')
            THEN 'bad_source' END,
        CASE WHEN source_instance IS NULL OR created_at IS NULL THEN 'no_provenance' END
    ]) AS rule, tweet_id, source_instance
    FROM sightings
)
WHERE rule IS NOT NULL
