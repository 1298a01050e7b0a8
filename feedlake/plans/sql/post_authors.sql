-- uses: single_results as raw_results, own_fields
SELECT doc_id AS result_id, path, author_id, author_handle, author_name FROM own_fields
