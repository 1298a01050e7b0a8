-- The raw results of all responses. `place` is [instruction_no, entry_no, member_no].
-- uses: page_elements, page_members, detail_elements
WITH detail_members AS (
    SELECT response_id, instruction_no, entry_no, entry_kind,
        (generate_subscripts(members, 1) - 1)::INT AS member_no, unnest(members) AS member
    FROM detail_elements
    WHERE NOT broken
), found AS (
    SELECT response_id, [instruction_no, entry_no, 0] AS place, entry_kind, 'timeline' AS top_source,
        entry -> '$.content.itemContent.tweet_results.result' AS result
    FROM page_elements WHERE entry_kind = 'post'
    UNION ALL
    SELECT response_id, [instruction_no, entry_no, member_no], 'module', 'timeline_conversation', result
    FROM page_members WHERE item_type = 'TimelineTweet'
    UNION ALL
    SELECT response_id, [instruction_no, entry_no, 0], entry_kind, 'detail',
        entry -> '$.content.itemContent.tweet_results.result'
    FROM detail_elements WHERE entry_kind = 'post'
    UNION ALL
    SELECT response_id, [instruction_no, entry_no, member_no], entry_kind, 'detail',
        member -> '$.item.itemContent.tweet_results.result'
    FROM detail_members WHERE (member ->> '$.item.itemContent.itemType') = 'TimelineTweet'
)
SELECT response_id AS doc_id, place, entry_kind, top_source, received_at, result
FROM found JOIN documents USING (response_id)
WHERE json_type(result) <> 'NULL'
