WITH added AS (
    SELECT user_id, peer_id FROM call_log WHERE op = 'follow' AND user_id IN (SELECT id FROM accounts)
    EXCEPT
    SELECT follower_id, streamer_id FROM user_follows
)
SELECT a.id, count(user_id) AS added, coalesce(a.followers, 0) + count(user_id) AS followers
FROM accounts a
LEFT JOIN added ON peer_id = a.id
GROUP BY a.id, a.followers
