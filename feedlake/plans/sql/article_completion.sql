-- uses: sightings
SELECT tweet_id, row_id AS best_row_id, coalesce(text, '') AS text,
    count(*) FILTER (tweet_source = 'detail') OVER post > 0 AS is_detailed,
    min(created_at) OVER post AS first_seen_at,
    min(created_at) FILTER (tweet_source = 'detail') OVER post AS first_detail_at
FROM sightings
WHERE list_contains(tags, 'article')
WINDOW post AS (PARTITION BY tweet_id)
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY length(coalesce(text, '')) DESC, row_id DESC) = 1
