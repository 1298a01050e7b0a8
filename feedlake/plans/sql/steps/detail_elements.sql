-- The entries of each detail response, up to and including the instruction or entry that ends it.
-- uses: documents
WITH instructions AS (
    SELECT response_id, (generate_subscripts(list, 1) - 1)::INT AS instruction_no, unnest(list) AS instruction
    FROM (
        SELECT response_id, json_extract(doc, '$.data.threaded_conversation_with_injections_v2.instructions[*]') AS list
        FROM documents
        WHERE kind = 'detail'
    )
), named AS (
    SELECT *, CASE instruction ->> 'type'
        WHEN 'TimelineAddEntries' THEN 'entries' WHEN 'TimelineAddToModule' THEN 'moduleItems'
    END AS list_name, json_extract(instruction -> list_name, '$[*]') AS list
    FROM instructions
), classified AS (
    SELECT *, CASE
        WHEN json_type(entry, '$.item') <> 'NULL' THEN 'member'
        WHEN (entry ->> '$.content.entryType') = 'TimelineTimelineModule' THEN 'module'
        WHEN json_exists(entry, '$.content.itemContent.tweet_results.result')
            OR len(list_filter(json_type(entry, '$.content.itemContent.tweet_results.*'), lambda t: t <> 'NULL')) > 0
            THEN 'post'
        ELSE 'other'
    END AS entry_kind,
    CASE entry_kind
        WHEN 'member' THEN [entry] WHEN 'module' THEN json_extract(entry, '$.content.items[*]')
    END AS members
    FROM (
        SELECT response_id, instruction_no, (generate_subscripts(list, 1) - 1)::INT AS entry_no, unnest(list) AS entry
        FROM named
    )
), elements AS (
    SELECT *, coalesce(
        json_type(entry) <> 'OBJECT'
        OR entry_kind = 'post' AND NOT json_exists(entry, '$.content.itemContent.tweet_results.result')
        OR len(list_filter(members, lambda m: json_type(m) <> 'OBJECT'
            OR (m ->> '$.item.itemContent.itemType') = 'TimelineTweet'
            AND NOT json_exists(m, '$.item.itemContent.tweet_results.result'))) > 0,
        false) AS broken
    FROM classified
    UNION ALL
    SELECT response_id, instruction_no, -1, instruction, NULL, NULL, true
    FROM named
    WHERE json_type(instruction) <> 'OBJECT'
        OR list_name IS NOT NULL AND json_type(instruction -> list_name) IS DISTINCT FROM 'ARRAY'
)
SELECT * FROM elements
QUALIFY sum(broken::INT) OVER (PARTITION BY response_id ORDER BY instruction_no, entry_no) = broken::INT
