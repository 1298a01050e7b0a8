-- uses: response_results as raw_results, nodes
SELECT doc_id AS response_id, seq, place[1] AS instruction_no, place[2] AS entry_no, place[3] AS member_no, path, id
FROM nodes
