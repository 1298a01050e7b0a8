-- uses: expand_embedded
SELECT result_id, path, seq, id, length(path)::INT AS depth FROM expand_embedded WHERE path LIKE '%q'
