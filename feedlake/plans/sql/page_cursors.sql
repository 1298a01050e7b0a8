-- uses: timeline_entries
SELECT response_id, source_instance, received_at,
    arg_max(cursor_value, [instruction_no, entry_no]) FILTER (entry_kind = 'cursor_top' AND cursor_value <> '')
        AS next_cursor
FROM documents LEFT JOIN timeline_entries USING (response_id)
WHERE kind = 'timeline'
GROUP BY ALL
