-- uses: detail_fetches
SELECT response_id, focal_id, lag(response_id) OVER in_turn AS previous_response_id,
    epoch_us(received_at) - epoch_us(lag(received_at) OVER in_turn) AS gap_us,
    source_instance = lag(source_instance) OVER in_turn AS same_instance
FROM detail_fetches
WHERE focal_id <> ''
WINDOW in_turn AS (PARTITION BY focal_id ORDER BY received_at, response_id)
QUALIFY gap_us < 72 * 3600 * 1000000::BIGINT
