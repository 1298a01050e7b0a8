-- uses: detail_elements
SELECT response_id, instruction_no, entry_no, entry_kind, broken FROM detail_elements WHERE entry_no >= 0
