WITH pairs AS (
    SELECT user_id, peer_id,
           (arg_max(op, seq) = 'follow')::INT
           - EXISTS (SELECT 1 FROM user_follows WHERE follower_id = user_id AND streamer_id = peer_id)::INT AS step
    FROM call_log
    WHERE op = 'unfollow' OR (op = 'follow' AND user_id IN (SELECT id FROM accounts))
    GROUP BY user_id, peer_id
)
SELECT a.id AS streamer_id, (coalesce(a.followers, 0) + coalesce(sum(step), 0))::BIGINT AS followers
FROM accounts a
LEFT JOIN pairs ON peer_id = a.id
GROUP BY a.id, a.followers
