-- uses: page_elements
SELECT response_id, instruction_no, entry_no, entry_id, entry_kind,
    CASE WHEN entry_kind IN ('cursor_top', 'cursor_bottom') THEN entry ->> '$.content.value' END AS cursor_value
FROM page_elements
WHERE NOT ends_page
