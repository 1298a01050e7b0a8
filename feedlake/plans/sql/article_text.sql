-- uses: single_results as raw_results, own_fields
SELECT doc_id AS result_id, path, title, own_text AS text, text_kind = 'article_body' AS is_complete
FROM own_fields
WHERE is_article
