-- uses: single_results as raw_results, own_fields
SELECT doc_id AS result_id, path, publish_timestamp FROM own_fields
