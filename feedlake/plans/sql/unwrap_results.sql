-- uses: single_results as raw_results, judged
SELECT doc_id AS result_id, status, was_wrapped, id,
    CASE WHEN status = 'unavailable' THEN coalesce(post ->> 'reason', 'unknown') END AS reason
FROM judged
