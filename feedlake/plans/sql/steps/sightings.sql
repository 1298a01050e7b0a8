-- The catalogue with its nested fields as columns.
SELECT id AS row_id, tweet_id, created_at, unnest(machine_data), unnest(tweet_data, recursive := true) FROM catalogue
