-- uses: response_results as raw_results, judged
SELECT doc_id AS response_id, place[1] AS instruction_no, place[2] AS entry_no, place[3] AS member_no,
    entry_kind, status, was_wrapped, id
FROM judged
WHERE top_source = 'detail'
