-- uses: missing_parents, tagged_candidates
WITH reasons AS (
    SELECT response_id, id AS candidate_id, unnest(split(tags, ',')) AS reason FROM tagged_candidates
    UNION
    SELECT response_id, reply_to_id, 'missing_parent' FROM missing_parents
)
SELECT response_id, candidate_id, string_agg(reason, ',' ORDER BY reason) AS reasons, received_at AS requested_at
FROM reasons JOIN documents USING (response_id)
WHERE reason IN ('article', 'conversation_tail', 'missing_parent')
GROUP BY ALL
