SELECT id AS row_id, tweet_id, created_at
FROM catalogue
WHERE created_at IS NULL OR created_at >= TIMESTAMPTZ '2026-03-05 12:00:00+00'
