WITH calls AS (
    SELECT DISTINCT seq, ts::DATE AS batch_date, user_id, peer_id, (op = 'follow')::INT AS present
    FROM call_log
    WHERE op = 'unfollow' OR (op = 'follow' AND user_id IN (SELECT id FROM accounts))
), steps AS (
    SELECT batch_date, peer_id AS streamer_id,
           present - coalesce(
               lag(present) OVER (PARTITION BY user_id, peer_id ORDER BY batch_date, seq),
               EXISTS (SELECT 1 FROM user_follows f WHERE f.follower_id = user_id AND f.streamer_id = peer_id)::INT
           ) AS step
    FROM calls
)
SELECT batch_date, streamer_id, count(*) FILTER (step = 1) AS gained, count(*) FILTER (step = -1) AS lost,
       (coalesce(a.followers, 0) + sum(sum(step)) OVER (PARTITION BY streamer_id ORDER BY batch_date))::BIGINT
           AS followers
FROM steps
JOIN accounts a ON a.id = streamer_id
WHERE step <> 0
GROUP BY batch_date, streamer_id, a.followers
