-- uses: timeline_entries
SELECT entry_kind, regexp_extract(entry_id, '^(?:[A-Za-z]+-)*') AS id_family, count(*) AS entries,
    count(DISTINCT response_id) AS pages
FROM timeline_entries
GROUP BY ALL
