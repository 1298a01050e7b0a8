-- The members of each timeline module, up to and including a broken one.
-- uses: page_elements
WITH members AS (
    SELECT response_id, instruction_no, entry_no,
        (generate_subscripts(list, 1) - 1)::INT AS member_no, unnest(list) AS member
    FROM (SELECT *, json_extract(entry, '$.content.items[*]') AS list FROM page_elements WHERE entry_kind = 'module')
), opened AS (
    SELECT *, member ->> '$.item.itemContent.itemType' AS item_type,
        member -> '$.item.itemContent.tweet_results.result' AS result,
        item_type IS NULL OR item_type = 'TimelineTweet' AND coalesce(json_type(result), 'NULL') = 'NULL' AS broken
    FROM members
)
SELECT * FROM opened
QUALIFY sum(broken::INT) OVER (PARTITION BY response_id, instruction_no, entry_no ORDER BY member_no) = broken::INT
