WITH friends AS (
    SELECT DISTINCT unnest([sender_id, receiver_id]) AS user_id, unnest([receiver_id, sender_id]) AS friend_id
    FROM friendships
    WHERE accepted
), answers AS (
    SELECT 'category_viewers' AS op, category_id AS argument, [coalesce(sum(viewers), 0)::BIGINT] AS answer
    FROM media
    WHERE category_id IN (SELECT id FROM categories)
    GROUP BY category_id
    UNION ALL
    SELECT 'friends_watching', user_id, list(friend_id ORDER BY friend_id)
    FROM friends
    JOIN accounts a ON a.id = friend_id AND a.status = 'online'
    JOIN media m ON m.id = a.watching_id
    WHERE m.streamer_id IN (SELECT id FROM accounts) AND m.category_id IN (SELECT id FROM categories)
    GROUP BY user_id
    UNION ALL
    SELECT 'top_followed_live', follower_id, list(m.id ORDER BY coalesce(viewers, 0) DESC, m.id)[:10]
    FROM (SELECT DISTINCT follower_id, streamer_id FROM user_follows)
    JOIN media m USING (streamer_id)
    WHERE end_at IS NULL AND streamer_id IN (SELECT id FROM accounts)
    GROUP BY follower_id
), calls AS (
    SELECT DISTINCT seq, op, CASE op WHEN 'category_viewers' THEN category_id ELSE user_id END AS argument
    FROM call_log
    WHERE op IN ('category_viewers', 'friends_watching', 'top_followed_live')
)
SELECT seq, op, coalesce(answer, []) AS answer
FROM calls
LEFT JOIN answers USING (op, argument)
