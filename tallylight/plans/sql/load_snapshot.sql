WITH sound_accounts AS (
    SELECT * FROM accounts
    WHERE length(username) <= 128 AND length(email) <= 128 AND length(password) <= 254
      AND coalesce(strlen(biography), 0) <= 255 AND coalesce(octet_length(profile_picture), 0) <= 65535
      AND status IN ('online', 'offline', 'invisible') AND views IS NOT NULL AND followers IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY lower(translate(username, 'ςİ', 'σi'))) AND id = min(id) OVER (PARTITION BY lower(translate(email, 'ςİ', 'σi')))
), sound_media AS (
    SELECT * FROM media
    WHERE length(file_id) <= 255 AND length(title) <= 255 AND begin_at IS NOT NULL AND published IS NOT NULL
      AND views IS NOT NULL AND viewers IS NOT NULL AND coalesce(chat_mode IN ('follow_only', 'sub_only'), true)
), sound_categories AS (
    SELECT * FROM categories WHERE length(name) <= 128 QUALIFY id = min(id) OVER (PARTITION BY lower(translate(name, 'ςİ', 'σi')))
), sound_follows AS (
    SELECT DISTINCT * FROM user_follows WHERE begin_at IS NOT NULL
), links AS (
    SELECT 'media_tags' AS link, id, lower(translate(unnest(tags), 'ςİ', 'σi')) AS tag FROM sound_media
    UNION
    SELECT 'category_tags', id, lower(translate(unnest(tags), 'ςİ', 'σi')) FROM sound_categories
), counts (table_name, offered, loaded) AS (
    SELECT 'accounts', count(*), (SELECT count(*) FROM sound_accounts) FROM accounts
    UNION ALL SELECT 'media', count(*), (SELECT count(*) FROM sound_media) FROM media
    UNION ALL SELECT 'categories', count(*), (SELECT count(*) FROM sound_categories) FROM categories
    UNION ALL
    SELECT 'teams', count(*),
           count(DISTINCT lower(translate(name, 'ςİ', 'σi'))) FILTER (length(name) <= 128 AND coalesce(strlen(description), 0) <= 255)
    FROM teams
    UNION ALL
    SELECT 'planned_events', count(*),
           count(DISTINCT lower(translate(name, 'ςİ', 'σi'))) FILTER (
               length(name) <= 128 AND coalesce(strlen(description), 0) <= 255
               AND begin_at IS NOT NULL AND end_at IS NOT NULL)
    FROM planned_events
    UNION ALL
    SELECT 'clips', count(*),
           count(views) FILTER (begin_at IS NOT NULL AND end_at IS NOT NULL AND create_at IS NOT NULL)
    FROM clips
    UNION ALL SELECT 'user_follows', count(*), count(begin_at) FROM (SELECT DISTINCT * FROM user_follows)
    UNION ALL SELECT 'category_follows', count(*), count(*) FROM (SELECT DISTINCT * FROM category_follows)
    UNION ALL SELECT 'friendships', count(*), count(accepted) FROM (SELECT DISTINCT * FROM friendships)
    UNION ALL
    SELECT 'subscriptions', count(*), count(begin_at) FILTER (tier IN ('1', '2', '3'))
    FROM (SELECT DISTINCT * FROM subscriptions)
    UNION ALL
    SELECT 'messages', count(*), count(sent_at) FILTER (strlen(text) <= 255) FROM (SELECT DISTINCT * FROM messages)
    UNION ALL SELECT 'media_tags', count(tag), count(*) FILTER (length(tag) <= 128) FROM links WHERE link = 'media_tags'
    UNION ALL
    SELECT 'category_tags', count(tag), count(*) FILTER (length(tag) <= 128) FROM links WHERE link = 'category_tags'
    UNION ALL SELECT 'tags', count(DISTINCT tag), count(DISTINCT tag) FROM links WHERE length(tag) <= 128
)
SELECT table_name, loaded AS loaded_rows, offered - loaded AS rejected_rows,
       CASE WHEN table_name = 'accounts' THEN
           (SELECT coalesce(sum(followers), 0) FROM sound_accounts)
           + (SELECT count(*) FROM sound_follows WHERE streamer_id IN (SELECT id FROM sound_accounts))
       END::BIGINT AS follower_total
FROM counts
