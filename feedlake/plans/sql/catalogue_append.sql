-- uses: normalize_items, stamp_provenance
SELECT result_id, seq, id AS tweet_id, text, tags, normalize_items.tweet_source, source_instance,
    received_at AS created_at
FROM normalize_items JOIN stamp_provenance USING (result_id) JOIN post_results USING (result_id)
WHERE source_instance IS NOT NULL
