-- uses: single_results as raw_results, flat_records
SELECT doc_id AS result_id, * EXCLUDE (doc_id, place, path) FROM flat_records
