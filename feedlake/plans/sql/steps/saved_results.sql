WITH listed AS (
    SELECT file_name, saved_at, CASE
        WHEN contains(entry ->> 'entryId', 'tweet-') THEN [entry -> '$.content.itemContent.tweet_results.result']
        WHEN contains(entry ->> 'entryId', 'home-conversation-') THEN list_transform(
            json_extract(entry, '$.content.items[*]'),
            lambda m: json_extract(m, '$.item.itemContent.tweet_results.result'))
    END AS list
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS entry FROM saved_entries)
)
SELECT file_name AS doc_id, [item_no] AS place, 'timeline' AS top_source, saved_at AS received_at, result
FROM (SELECT file_name, saved_at, generate_subscripts(list, 1) AS item_no, unnest(list) AS result FROM listed)
QUALIFY bool_and(coalesce(json_type(result), 'NULL') <> 'NULL') OVER (PARTITION BY file_name)
