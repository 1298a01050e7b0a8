-- uses: timeline_items, page_members
SELECT response_id, instruction_no, entry_no, member_no, id, count(*) OVER module AS main_posts,
    count(*) OVER module >= 3 AND member_no = max(member_no) OVER module AND broken IS NULL AS is_tail
FROM timeline_items
LEFT JOIN (SELECT response_id, instruction_no, entry_no, broken FROM page_members WHERE broken)
    USING (response_id, instruction_no, entry_no)
WHERE tweet_source = 'timeline_conversation' AND status = 'ok' AND NOT was_wrapped
WINDOW module AS (PARTITION BY response_id, instruction_no, entry_no)
