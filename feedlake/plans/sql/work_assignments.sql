-- uses: shared_work_list
WITH active AS (
    SELECT DISTINCT source_instance AS name
    FROM detail_candidates JOIN responses USING (response_id)
    WHERE requested_at > TIMESTAMPTZ '2026-04-04 06:00:00+00' AND requested_at <= TIMESTAMPTZ '2026-04-04 12:00:00+00'
)
SELECT candidate_id, open_requests, due_since, due_instance,
    first(name ORDER BY name = due_instance DESC, md5(name || ' ' || candidate_id) DESC) AS assigned_to
FROM shared_work_list LEFT JOIN active ON true
WHERE open_requests > 0
GROUP BY ALL
