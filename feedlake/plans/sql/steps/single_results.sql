SELECT result_id AS doc_id, [0] AS place, coalesce(tweet_source, 'timeline') AS top_source, received_at,
    CASE WHEN json_valid(body) THEN body::JSON END AS result
FROM post_results
