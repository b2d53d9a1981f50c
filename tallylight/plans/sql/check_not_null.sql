WITH flags (table_name, row_key, nulls) AS (
    SELECT 'accounts', id::VARCHAR, MAP {
        'username': username IS NULL, 'email': email IS NULL, 'password': password IS NULL,
        'status': status IS NULL, 'views': views IS NULL, 'followers': followers IS NULL}
    FROM accounts
    UNION ALL
    SELECT 'media', id::VARCHAR, MAP {
        'file_id': file_id IS NULL, 'title': title IS NULL, 'begin_at': begin_at IS NULL,
        'published': published IS NULL, 'views': views IS NULL, 'viewers': viewers IS NULL,
        'tags': list_count(tags) < len(tags)}
    FROM media
    UNION ALL
    SELECT 'categories', id::VARCHAR, MAP {'name': name IS NULL, 'tags': list_count(tags) < len(tags)} FROM categories
    UNION ALL
    SELECT 'teams', id::VARCHAR, MAP {'name': name IS NULL} FROM teams
    UNION ALL
    SELECT 'planned_events', id::VARCHAR, MAP {
        'name': name IS NULL, 'begin_at': begin_at IS NULL, 'end_at': end_at IS NULL}
    FROM planned_events
    UNION ALL
    SELECT 'clips', id::VARCHAR, MAP {
        'begin_at': begin_at IS NULL, 'end_at': end_at IS NULL, 'views': views IS NULL, 'create_at': create_at IS NULL}
    FROM clips
    UNION ALL
    SELECT 'user_follows', follower_id || ':' || streamer_id, MAP {'begin_at': begin_at IS NULL} FROM user_follows
    UNION ALL
    SELECT 'subscriptions', follower_id || ':' || streamer_id, MAP {'begin_at': begin_at IS NULL, 'tier': tier IS NULL}
    FROM subscriptions
    UNION ALL
    SELECT 'friendships', sender_id || ':' || receiver_id, MAP {'accepted': accepted IS NULL} FROM friendships
    UNION ALL
    SELECT 'messages', id::VARCHAR, MAP {'text': text IS NULL, 'sent_at': sent_at IS NULL} FROM messages
)
SELECT DISTINCT table_name, rule, row_key
FROM (SELECT table_name, row_key, unnest(map_keys(nulls)) AS rule, unnest(map_values(nulls)) AS broken FROM flags)
WHERE broken
