SELECT DISTINCT response_id, source_instance, received_at, focal_id FROM responses WHERE kind = 'detail'
