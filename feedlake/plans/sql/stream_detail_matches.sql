-- uses: detail_candidates, detail_fetches
SELECT page.response_id, candidate_id, answer.response_id AS detail_response_id,
    epoch_us(answer.received_at) - epoch_us(requested_at) AS wait_us
FROM detail_candidates
JOIN documents AS page USING (response_id)
LEFT JOIN detail_fetches AS answer ON answer.source_instance = page.source_instance AND answer.focal_id = candidate_id
    AND answer.received_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTES
