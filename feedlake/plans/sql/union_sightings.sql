-- uses: timeline_posts, detail_posts
SELECT response_id, seq, id AS tweet_id, author_id, text, tags, tweet_source, source_instance, received_at AS created_at
FROM (FROM timeline_posts UNION ALL BY NAME FROM detail_posts) JOIN documents USING (response_id, source_instance)
