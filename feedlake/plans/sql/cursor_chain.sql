-- uses: page_cursors
SELECT response_id, source_instance, next_cursor,
    lag(next_cursor) OVER (PARTITION BY source_instance ORDER BY received_at, response_id) AS request_cursor,
    CASE WHEN request_cursor IS NULL THEN 'launch' ELSE 'ptr' END AS request_context
FROM page_cursors
