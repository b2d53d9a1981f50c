WITH follows AS (
    SELECT follower_id, streamer_id, count(*) OVER (PARTITION BY streamer_id) AS audience
    FROM (SELECT DISTINCT follower_id, streamer_id FROM user_follows)
), pairs AS (
    SELECT a.streamer_id, b.streamer_id AS other_id, count(*) AS shared_followers,
           count(*) / (min(a.audience + b.audience) - count(*)) AS jaccard
    FROM follows a
    JOIN follows b ON b.follower_id = a.follower_id AND b.streamer_id <> a.streamer_id
    GROUP BY ALL
)
SELECT streamer_id,
       row_number() OVER (PARTITION BY streamer_id ORDER BY shared_followers DESC, other_id)::INT AS place,
       other_id, shared_followers, jaccard
FROM pairs
QUALIFY place <= 5
