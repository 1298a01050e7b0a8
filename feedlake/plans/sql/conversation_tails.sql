-- uses: module_main_posts
SELECT * EXCLUDE (is_tail) FROM module_main_posts WHERE is_tail
