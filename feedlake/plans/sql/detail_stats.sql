-- uses: detail_entries, thread_filter
WITH counted AS (
    SELECT response_id, entry_kind FROM detail_entries
    UNION ALL BY NAME
    SELECT doc_id AS response_id, entry_kind AS post_from FROM nodes JOIN raw_results USING (doc_id, place)
    UNION ALL BY NAME
    SELECT response_id, is_focal FROM thread_filter WHERE is_kept
)
SELECT response_id, count(entry_kind) AS total_entries,
    count(*) FILTER (entry_kind = 'post') AS entries_tweet,
    count(*) FILTER (entry_kind = 'module') AS entries_module,
    count(*) FILTER (post_from <> 'post') AS items_from_module,
    count(post_from) AS total_items_loaded,
    count(is_focal) AS posts_kept,
    coalesce(bool_or(is_focal), false) AS focal_found
FROM documents LEFT JOIN counted USING (response_id)
WHERE kind = 'detail'
GROUP BY response_id
