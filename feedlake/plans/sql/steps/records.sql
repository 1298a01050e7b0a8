-- Adds what a retweet takes from its original.
-- uses: own_fields
WITH chains AS (
    SELECT own.doc_id, own.seq, arg_max(below.own_text, length(below.path)) AS text,
        max(below.id) FILTER (below.path = own.path || 'r') AS retweet_tweet_id
    FROM own_fields AS own
    JOIN own_fields AS below ON below.doc_id = own.doc_id AND below.place = own.place
        AND rtrim(below.path, 'r') = rtrim(own.path, 'r') AND length(below.path) >= length(own.path)
    GROUP BY ALL
)
SELECT * FROM own_fields JOIN chains USING (doc_id, seq)
