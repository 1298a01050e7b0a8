-- uses: documents
WITH rooted AS (
    SELECT response_id, (doc -> '$.data.home') -> list_filter(
        json_keys(doc, '$.data.home'),
        lambda name: ends_with(name, 'timeline_urt') AND json_type((doc -> '$.data.home') -> name) <> 'NULL'
    )[1] AS root
    FROM documents
    WHERE kind = 'timeline'
), listed AS (
    SELECT response_id, json_extract(root, '$.instructions[*]') AS list FROM rooted
)
SELECT response_id, (generate_subscripts(list, 1) - 1)::INT AS instruction_no, unnest(list) AS instruction FROM listed
