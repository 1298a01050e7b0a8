-- uses: timeline_entries, response_results as raw_results, nodes
WITH counted AS (
    SELECT response_id, entry_kind, NULL AS post_from FROM timeline_entries
    UNION ALL
    SELECT doc_id, NULL, entry_kind FROM nodes JOIN raw_results USING (doc_id, place)
)
SELECT response_id, count(entry_kind) AS total_entries,
    count(*) FILTER (entry_kind = 'post') AS entries_tweet,
    count(*) FILTER (entry_kind = 'module') AS entries_module,
    count(*) FILTER (entry_kind IN ('cursor_top', 'cursor_bottom')) AS entries_cursor,
    count(*) FILTER (post_from = 'module') AS items_from_module,
    count(post_from) AS total_items_loaded
FROM documents LEFT JOIN counted USING (response_id)
WHERE kind = 'timeline'
GROUP BY response_id
