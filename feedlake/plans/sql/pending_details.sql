-- uses: detail_candidates
SELECT * FROM detail_candidates
WHERE NOT EXISTS (
    FROM catalogue
    WHERE tweet_id = candidate_id AND tweet_data.tweet_source = 'detail'
        AND created_at > requested_at - INTERVAL 72 HOURS AND created_at <= requested_at
)
