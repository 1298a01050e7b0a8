-- uses: page_instructions
SELECT response_id, instruction_no, instruction ->> 'type' AS instruction_type,
    CASE WHEN json_type(instruction, '$.entries') = 'ARRAY' THEN json_array_length(instruction, '$.entries') END::BIGINT
        AS entries
FROM page_instructions
