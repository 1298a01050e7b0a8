-- uses: documents, page_instructions
SELECT response_id, kind, source_instance, received_at, focal_id, deliveries, strlen(body) AS body_bytes, CASE
    WHEN coalesce(body, '') = '' THEN 'missing'
    WHEN doc IS NULL THEN 'malformed'
    WHEN response_id IN (SELECT response_id FROM page_instructions) THEN 'ok'
    WHEN kind = 'detail' AND json_array_length(doc, '$.data.threaded_conversation_with_injections_v2.instructions') > 0
        THEN 'ok'
    ELSE 'no_instructions'
END AS status
FROM documents JOIN (SELECT response_id, count(*) AS deliveries FROM responses GROUP BY ALL) USING (response_id)
