-- uses: page_cursors
SELECT source_instance, response_id, received_at, next_cursor, if(next_cursor IS NULL, 'launch', 'ptr') AS next_context
FROM page_cursors
QUALIFY row_number() OVER (PARTITION BY source_instance ORDER BY received_at DESC, response_id DESC) = 1
