-- uses: timeline_entries, timeline_items
WITH notices AS (
    SELECT entry_id[7:] AS tweet_id, count(*) AS notices, min(received_at) AS first_notice_at,
        max(received_at) AS last_notice_at
    FROM timeline_items
    JOIN timeline_entries USING (response_id, instruction_no, entry_no)
    JOIN documents USING (response_id)
    WHERE entry_kind = 'post' AND status IN ('tombstone', 'unavailable')
    GROUP BY ALL
)
SELECT tweet_id, notices, first_notice_at, max(created_at) FILTER (created_at < first_notice_at) AS last_stored_at,
    max(created_at) > max(last_notice_at) AS seen_again
FROM notices JOIN catalogue USING (tweet_id)
GROUP BY tweet_id, notices, first_notice_at
HAVING last_stored_at IS NOT NULL
