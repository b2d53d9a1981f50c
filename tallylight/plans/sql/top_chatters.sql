WITH activity AS (
    SELECT streamer_id, sender_id, count(DISTINCT l.id) AS message_count, count(DISTINCT media_id) AS broadcasts
    FROM messages l
    JOIN media m ON m.id = l.media_id
    GROUP BY ALL
)
SELECT streamer_id,
       row_number() OVER (PARTITION BY streamer_id ORDER BY message_count DESC, sender_id)::INT AS place,
       sender_id, message_count, broadcasts,
       EXISTS (SELECT 1 FROM user_follows f WHERE follower_id = sender_id AND f.streamer_id = a.streamer_id)
           AS is_follower,
       (SELECT min(tier) FROM subscriptions s WHERE follower_id = sender_id AND s.streamer_id = a.streamer_id) AS tier
FROM activity a
QUALIFY place <= 10
