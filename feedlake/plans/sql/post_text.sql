-- uses: single_results as raw_results, own_fields
SELECT doc_id AS result_id, path, own_text, text_kind, is_article FROM own_fields
