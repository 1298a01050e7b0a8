-- uses: author_interactions
WITH RECURSIVE authors AS (
    SELECT author_id, author_id NOT IN (SELECT from_author FROM author_interactions) AS is_dangling
    FROM (SELECT DISTINCT unnest([from_author, to_author]) AS author_id FROM author_interactions)
), shares AS (
    SELECT from_author, to_author, weight / sum(weight) OVER (PARTITION BY from_author) AS share
    FROM author_interactions
    UNION ALL
    SELECT author_id, author_id, 0 FROM authors
), scores AS (
    SELECT 0 AS step, author_id, 1 / count(*) OVER () AS score FROM authors
    UNION ALL
    SELECT step + 1, to_author, max(base) + 0.85 * sum(score * share)
    FROM (
        SELECT *, (0.15 + 0.85 * sum(if(is_dangling, score, 0)) OVER ()) / count(*) OVER () AS base
        FROM scores JOIN authors USING (author_id)
        WHERE step < 20
    ) JOIN shares ON from_author = author_id
    GROUP BY step, to_author
)
SELECT author_id, score FROM scores WHERE step = 20
