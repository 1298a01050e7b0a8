-- uses: pending_details
WITH RECURSIVE turns AS (
    SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY requested_at, response_id) AS turn
    FROM pending_details
), walk AS (
    SELECT candidate_id, turn, response_id, {id: response_id, time: requested_at} AS cover FROM turns WHERE turn = 1
    UNION ALL
    SELECT turns.candidate_id, turns.turn, turns.response_id,
        if(requested_at >= cover.time + INTERVAL 72 HOURS, {id: turns.response_id, time: requested_at}, cover)
    FROM walk JOIN turns ON turns.candidate_id = walk.candidate_id AND turns.turn = walk.turn + 1
)
SELECT response_id, candidate_id, cover.id = response_id AS is_fetched, cover.id AS covered_by FROM walk
