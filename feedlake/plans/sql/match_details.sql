-- uses: pending_details, detail_fetches
SELECT detail_fetches.response_id, focal_id, count(*) AS pending_pages, min(requested_at) AS first_requested_at
FROM detail_fetches JOIN pending_details ON candidate_id = focal_id
GROUP BY ALL
