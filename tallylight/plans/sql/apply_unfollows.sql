WITH removed AS (
    SELECT user_id, peer_id FROM call_log WHERE op = 'unfollow'
    INTERSECT
    SELECT follower_id, streamer_id FROM user_follows
)
SELECT a.id, count(user_id) AS removed, coalesce(a.followers, 0) - count(user_id) AS followers
FROM accounts a
LEFT JOIN removed ON peer_id = a.id
GROUP BY a.id, a.followers
