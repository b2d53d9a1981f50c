WITH holders (table_name, row_key, pointers) AS (
    SELECT 'accounts', id::VARCHAR, MAP {'streaming_id': streaming_id, 'watching_id': watching_id, 'team_id': team_id}
    FROM accounts
    UNION ALL
    SELECT 'media', id::VARCHAR, MAP {'streamer_id': streamer_id, 'category_id': category_id} FROM media
    UNION ALL
    SELECT 'planned_events', id::VARCHAR, MAP {'streamer_id': streamer_id, 'category_id': category_id}
    FROM planned_events
    UNION ALL
    SELECT 'clips', id::VARCHAR, MAP {'creator_id': creator_id, 'media_id': media_id} FROM clips
    UNION ALL
    SELECT 'messages', id::VARCHAR, MAP {'sender_id': sender_id, 'media_id': media_id} FROM messages
    UNION ALL
    SELECT 'user_follows', follower_id || ':' || streamer_id,
           MAP {'follower_id': follower_id, 'streamer_id': streamer_id}
    FROM user_follows
    UNION ALL
    SELECT 'subscriptions', follower_id || ':' || streamer_id,
           MAP {'follower_id': follower_id, 'streamer_id': streamer_id}
    FROM subscriptions
    UNION ALL
    SELECT 'category_follows', follower_id || ':' || category_id,
           MAP {'follower_id': follower_id, 'category_id': category_id}
    FROM category_follows
    UNION ALL
    SELECT 'friendships', sender_id || ':' || receiver_id, MAP {'sender_id': sender_id, 'receiver_id': receiver_id}
    FROM friendships
)
SELECT DISTINCT table_name, rule, row_key, missing_id
FROM (
    SELECT table_name, row_key, unnest(map_keys(pointers)) AS rule, unnest(map_values(pointers)) AS missing_id
    FROM holders
)
WHERE missing_id IS NOT NULL AND CASE
    WHEN rule IN ('media_id', 'streaming_id', 'watching_id') THEN missing_id NOT IN (SELECT id FROM media)
    WHEN rule = 'category_id' THEN missing_id NOT IN (SELECT id FROM categories)
    WHEN rule = 'team_id' THEN missing_id NOT IN (SELECT id FROM teams)
    ELSE missing_id NOT IN (SELECT id FROM accounts)
END
