WITH claims (table_name, rule, row_key) AS (
    SELECT 'accounts', 'primary_key', id::VARCHAR FROM accounts
    UNION ALL SELECT 'media', 'primary_key', id::VARCHAR FROM media
    UNION ALL SELECT 'categories', 'primary_key', id::VARCHAR FROM categories
    UNION ALL SELECT 'teams', 'primary_key', id::VARCHAR FROM teams
    UNION ALL SELECT 'planned_events', 'primary_key', id::VARCHAR FROM planned_events
    UNION ALL SELECT 'clips', 'primary_key', id::VARCHAR FROM clips
    UNION ALL SELECT 'messages', 'primary_key', id::VARCHAR FROM messages
    UNION ALL SELECT 'user_follows', 'primary_key', follower_id || ':' || streamer_id FROM user_follows
    UNION ALL SELECT 'subscriptions', 'primary_key', follower_id || ':' || streamer_id FROM subscriptions
    UNION ALL SELECT 'category_follows', 'primary_key', follower_id || ':' || category_id FROM category_follows
    UNION ALL SELECT 'friendships', 'primary_key', sender_id || ':' || receiver_id FROM friendships
    UNION ALL SELECT 'accounts', 'username', lower(translate(username, 'ςİ', 'σi')) FROM accounts
    UNION ALL SELECT 'accounts', 'email', lower(translate(email, 'ςİ', 'σi')) FROM accounts
    UNION ALL SELECT 'categories', 'name', lower(translate(name, 'ςİ', 'σi')) FROM categories
    UNION ALL SELECT 'teams', 'name', lower(translate(name, 'ςİ', 'σi')) FROM teams
    UNION ALL SELECT 'planned_events', 'name', lower(translate(name, 'ςİ', 'σi')) FROM planned_events
    UNION ALL SELECT 'media', 'tags', id || ':' || lower(translate(unnest(tags), 'ςİ', 'σi')) FROM media
    UNION ALL SELECT 'categories', 'tags', id || ':' || lower(translate(unnest(tags), 'ςİ', 'σi')) FROM categories
)
SELECT table_name, rule, row_key, count(*) AS occurrences
FROM claims
WHERE row_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
