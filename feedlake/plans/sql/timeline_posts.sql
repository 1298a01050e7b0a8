-- uses: conversation_tails, flat_records
SELECT doc_id AS response_id, seq, source_instance, post.* EXCLUDE (doc_id, place, path, seq) REPLACE (
    concat_ws(',', nullif(tags, ''), CASE WHEN tail.id IS NOT NULL THEN 'conversation_tail' END) AS tags)
FROM flat_records AS post
JOIN documents ON documents.response_id = doc_id AND kind = 'timeline'
LEFT JOIN (SELECT *, '' AS tail_path FROM conversation_tails) AS tail
    ON tail.response_id = doc_id AND place = [instruction_no, entry_no, member_no] AND path = tail_path
