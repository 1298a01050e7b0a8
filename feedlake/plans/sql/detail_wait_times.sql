-- uses: pending_details, detail_fetches
SELECT pending.response_id, candidate_id, answer.response_id AS detail_response_id,
    epoch_us(received_at) - epoch_us(requested_at) AS wait_us
FROM pending_details AS pending
LEFT JOIN detail_fetches AS answer ON focal_id = candidate_id AND received_at >= requested_at
QUALIFY row_number() OVER (PARTITION BY pending.response_id, candidate_id ORDER BY received_at, answer.response_id) = 1
