-- uses: timeline_posts
SELECT response_id, seq, id, reply_to_id
FROM timeline_posts AS reply
WHERE reply_to_id <> ''
    AND NOT EXISTS (
        FROM timeline_posts AS shown WHERE shown.response_id = reply.response_id AND shown.id = reply.reply_to_id
    )
