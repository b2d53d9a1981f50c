WITH users AS (
    SELECT id FROM accounts
), topics AS (
    SELECT id FROM categories
), kept AS (
    SELECT id FROM media WHERE streamer_id IN (FROM users) AND category_id IN (FROM topics)
), deleted AS (
    SELECT 'media' AS table_name, id::VARCHAR AS row_key FROM media WHERE id NOT IN (FROM kept)
    UNION
    SELECT 'planned_events', id::VARCHAR
    FROM planned_events WHERE streamer_id NOT IN (FROM users) OR category_id NOT IN (FROM topics)
    UNION
    SELECT 'clips', id::VARCHAR FROM clips WHERE creator_id NOT IN (FROM users) OR media_id NOT IN (FROM kept)
    UNION
    SELECT 'messages', id::VARCHAR FROM messages WHERE sender_id NOT IN (FROM users) OR media_id NOT IN (FROM kept)
    UNION
    SELECT 'category_follows', follower_id || ':' || category_id
    FROM category_follows WHERE follower_id NOT IN (FROM users) OR category_id NOT IN (FROM topics)
    UNION
    SELECT 'user_follows', follower_id || ':' || streamer_id
    FROM user_follows WHERE follower_id NOT IN (FROM users) OR streamer_id NOT IN (FROM users)
    UNION
    SELECT 'subscriptions', follower_id || ':' || streamer_id
    FROM subscriptions WHERE follower_id NOT IN (FROM users) OR streamer_id NOT IN (FROM users)
    UNION
    SELECT 'friendships', sender_id || ':' || receiver_id
    FROM friendships WHERE sender_id NOT IN (FROM users) OR receiver_id NOT IN (FROM users)
)
SELECT table_name, row_key, 'deleted' AS outcome FROM deleted
UNION ALL
SELECT 'accounts', id::VARCHAR, 'cleared'
FROM accounts
WHERE (streaming_id IS NOT NULL AND streaming_id NOT IN (FROM kept))
   OR (watching_id IS NOT NULL AND watching_id NOT IN (FROM kept))
   OR (team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams))
