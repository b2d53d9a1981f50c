WITH flags (table_name, row_key, checks) AS (
    SELECT 'accounts', id::VARCHAR, MAP {
        'username': length(username) > 128, 'email': length(email) > 128, 'password': length(password) > 254,
        'biography': strlen(biography) > 255, 'profile_picture': octet_length(profile_picture) > 65535,
        'status': status NOT IN ('online', 'offline', 'invisible')}
    FROM accounts
    UNION ALL
    SELECT 'media', id::VARCHAR, MAP {
        'file_id': length(file_id) > 255, 'title': length(title) > 255,
        'chat_mode': chat_mode NOT IN ('follow_only', 'sub_only'),
        'tags': list_max([length(tag) FOR tag IN tags]) > 128}
    FROM media
    UNION ALL
    SELECT 'categories', id::VARCHAR, MAP {
        'name': length(name) > 128, 'tags': list_max([length(tag) FOR tag IN tags]) > 128}
    FROM categories
    UNION ALL
    SELECT 'teams', id::VARCHAR, MAP {'name': length(name) > 128, 'description': strlen(description) > 255} FROM teams
    UNION ALL
    SELECT 'planned_events', id::VARCHAR, MAP {'name': length(name) > 128, 'description': strlen(description) > 255}
    FROM planned_events
    UNION ALL
    SELECT 'subscriptions', follower_id || ':' || streamer_id, MAP {'tier': tier NOT IN ('1', '2', '3')}
    FROM subscriptions
    UNION ALL
    SELECT 'messages', id::VARCHAR, MAP {'text': strlen(text) > 255} FROM messages
)
SELECT DISTINCT table_name, rule, row_key
FROM (SELECT table_name, row_key, unnest(map_keys(checks)) AS rule, unnest(map_values(checks)) AS broken FROM flags)
WHERE broken
