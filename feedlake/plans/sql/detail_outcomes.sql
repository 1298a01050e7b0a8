-- uses: pending_details
SELECT response_id, count(pending.reasons) AS to_fetch, count(*) - count(pending.reasons) AS skipped
FROM detail_candidates LEFT JOIN pending_details AS pending USING (response_id, candidate_id)
GROUP BY response_id
