-- uses: distinct_posts
SELECT * FROM distinct_posts
