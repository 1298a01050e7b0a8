-- uses: sightings
SELECT row_id, tweet_id, epoch_us(created_at) - epoch_us(lag(created_at) OVER in_turn) AS elapsed_us,
    favorite_count - lag(favorite_count) OVER in_turn AS like_change, seen_by - lag(seen_by) OVER in_turn AS view_change
FROM (SELECT *, CASE WHEN regexp_full_match(views, '[0-9]{1,18}') THEN views::BIGINT END AS seen_by FROM sightings)
WHERE created_at IS NOT NULL AND favorite_count IS NOT NULL
WINDOW in_turn AS (PARTITION BY tweet_id ORDER BY created_at, row_id)
QUALIFY elapsed_us IS NOT NULL
