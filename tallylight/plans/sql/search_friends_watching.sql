WITH friends AS (
    SELECT DISTINCT unnest([sender_id, receiver_id]) AS user_id, unnest([receiver_id, sender_id]) AS friend_id
    FROM friendships
    WHERE accepted
), shown AS (
    SELECT m.id AS live_id, host.username AS watching_username, m.category_id, c.name AS category_name,
           m.end_at IS NULL AS is_live
    FROM media m
    JOIN categories c ON c.id = m.category_id
    JOIN accounts host ON host.id = m.streamer_id
)
SELECT user_id, friend_id, a.username AS friend_username, watching_username, live_id, category_id,
       category_name, is_live
FROM friends
JOIN accounts a ON a.id = friend_id AND a.status = 'online'
JOIN shown ON live_id = a.watching_id
