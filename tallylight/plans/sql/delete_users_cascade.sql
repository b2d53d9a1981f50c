WITH erased AS (
    SELECT id FROM accounts WHERE id IN (SELECT user_id FROM call_log WHERE op = 'delete_user')
), taken_down AS (
    SELECT id FROM media WHERE streamer_id IN (FROM erased)
)
SELECT 'accounts' AS table_name, id::VARCHAR AS row_key FROM erased
UNION
SELECT 'media', id::VARCHAR FROM taken_down
UNION
SELECT 'planned_events', id::VARCHAR FROM planned_events WHERE streamer_id IN (FROM erased)
UNION
SELECT 'clips', id::VARCHAR FROM clips WHERE creator_id IN (FROM erased) OR media_id IN (FROM taken_down)
UNION
SELECT 'messages', id::VARCHAR FROM messages WHERE sender_id IN (FROM erased) OR media_id IN (FROM taken_down)
UNION
SELECT 'category_follows', follower_id || ':' || category_id FROM category_follows WHERE follower_id IN (FROM erased)
UNION
SELECT 'user_follows', follower_id || ':' || streamer_id
FROM user_follows WHERE follower_id IN (FROM erased) OR streamer_id IN (FROM erased)
UNION
SELECT 'subscriptions', follower_id || ':' || streamer_id
FROM subscriptions WHERE follower_id IN (FROM erased) OR streamer_id IN (FROM erased)
UNION
SELECT 'friendships', sender_id || ':' || receiver_id
FROM friendships WHERE sender_id IN (FROM erased) OR receiver_id IN (FROM erased)
