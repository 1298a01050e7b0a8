-- What parsing gives up on. `raw` is JSON in this engine's own spelling.
-- uses: response_results as raw_results, judged
SELECT response_id, -1 AS instruction_no, -1 AS entry_no, -1 AS member_no, 'bad_body' AS reason, body AS raw
FROM documents WHERE kind IN ('timeline', 'detail') AND doc IS NULL
UNION ALL
SELECT response_id, instruction_no, entry_no, -1, if(entry_no < 0, 'bad_instruction', 'bad_entry'), entry::VARCHAR
FROM page_elements
WHERE ends_page
    OR entry_kind = 'post' AND coalesce(json_type(entry, '$.content.itemContent.tweet_results.result'), 'NULL') = 'NULL'
    OR entry_kind = 'module' AND json_type(entry, '$.content.items') IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT response_id, instruction_no, entry_no, -1, if(entry_no < 0, 'bad_instruction', 'bad_entry'), entry::VARCHAR
FROM detail_elements WHERE broken
UNION ALL
SELECT response_id, instruction_no, entry_no, member_no, 'bad_member', member::VARCHAR FROM page_members WHERE broken
UNION ALL
SELECT doc_id, place[1], place[2], place[3], status, result::VARCHAR FROM judged WHERE status <> 'ok'
