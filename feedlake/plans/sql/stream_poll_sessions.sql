WITH pages AS (
    SELECT DISTINCT response_id, source_instance, received_at FROM responses WHERE kind = 'timeline'
), marked AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY source_instance ORDER BY received_at)
        > INTERVAL 5 MINUTES AS follows_gap
    FROM pages
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY source_instance ORDER BY received_at) AS gaps FROM marked
)
SELECT source_instance, min(received_at) AS first_page_at, max(received_at) AS last_page_at, count(*) AS pages
FROM numbered
GROUP BY source_instance, gaps
