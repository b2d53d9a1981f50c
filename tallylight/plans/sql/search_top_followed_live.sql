SELECT f.follower_id AS user_id,
       row_number() OVER (PARTITION BY f.follower_id ORDER BY coalesce(m.viewers, 0) DESC, m.id)::INT AS place,
       a.username AS streamer_username, m.id, m.title, coalesce(m.viewers, 0) AS viewers
FROM (SELECT DISTINCT follower_id, streamer_id FROM user_follows) f
JOIN accounts a ON a.id = f.streamer_id
JOIN media m ON m.streamer_id = f.streamer_id AND m.end_at IS NULL
QUALIFY place <= 10
