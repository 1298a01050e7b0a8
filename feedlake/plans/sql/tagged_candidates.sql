-- uses: timeline_posts
SELECT response_id, seq, id, tags
FROM timeline_posts
WHERE list_has_any(split(tags, ','), ['article', 'conversation_tail'])
