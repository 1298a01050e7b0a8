-- uses: thread_filter, flat_records
SELECT response_id, post.seq, source_instance, is_focal, post.* EXCLUDE (doc_id, place, path, seq)
FROM thread_filter
JOIN documents USING (response_id)
JOIN flat_records AS post ON doc_id = response_id AND post.seq = thread_filter.seq
WHERE is_kept
