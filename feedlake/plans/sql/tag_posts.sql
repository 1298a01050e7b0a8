-- uses: single_results as raw_results, own_fields
SELECT doc_id AS result_id, path, coalesce(array_to_string(tags, ','), '') AS tags FROM own_fields
