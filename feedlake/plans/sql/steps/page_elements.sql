-- The entries of each page, up to and including the instruction or entry that ends it.
-- uses: page_instructions
WITH listed AS (
    SELECT response_id, instruction_no, json_extract(instruction, '$.entries[*]') AS list
    FROM page_instructions
    WHERE (instruction ->> 'type') = 'TimelineAddEntries'
), elements AS (
    SELECT *, json_type(entry) <> 'OBJECT' AS ends_page
    FROM (
        SELECT response_id, instruction_no, (generate_subscripts(list, 1) - 1)::INT AS entry_no, unnest(list) AS entry
        FROM listed
    )
    UNION ALL
    SELECT response_id, instruction_no, -1, instruction, true
    FROM page_instructions
    WHERE json_type(instruction) <> 'OBJECT'
        OR (instruction ->> 'type') = 'TimelineAddEntries'
            AND json_type(instruction, '$.entries') IS DISTINCT FROM 'ARRAY'
)
SELECT *, coalesce(entry ->> 'entryId', '') AS entry_id,
    CASE
        WHEN ends_page THEN NULL
        WHEN starts_with(entry_id, 'tweet-') THEN 'post'
        WHEN (entry ->> '$.content.entryType') = 'TimelineTimelineModule' THEN 'module'
        WHEN starts_with(entry_id, 'cursor-bottom-') THEN 'cursor_bottom'
        WHEN starts_with(entry_id, 'cursor-top-') THEN 'cursor_top'
        ELSE 'other'
    END AS entry_kind
FROM elements
QUALIFY sum(ends_page::INT) OVER (PARTITION BY response_id ORDER BY instruction_no, entry_no) = ends_page::INT
