-- uses: response_results as raw_results, own_fields
WITH posts AS (
    SELECT response_id, seq, id, author_id, focal_id FROM own_fields JOIN documents ON response_id = doc_id
    WHERE kind = 'detail'
), focal AS (
    SELECT response_id, min(seq) AS focal_seq, arg_min(author_id, seq) AS focal_author
    FROM posts WHERE id = focal_id GROUP BY ALL
)
SELECT response_id, seq, id, author_id, seq IS NOT DISTINCT FROM focal_seq AS is_focal,
    focal_seq IS NULL OR focal_author = '' OR seq <= focal_seq OR author_id = focal_author AS is_kept
FROM posts LEFT JOIN focal USING (response_id)
