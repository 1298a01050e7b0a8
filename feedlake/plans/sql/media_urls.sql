-- uses: single_results as raw_results, own_fields
SELECT doc_id AS result_id, path, coalesce(array_to_string(own_fields.media, ' '), '') AS media,
    len(own_fields.media) AS media_count
FROM own_fields
