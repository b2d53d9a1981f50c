WITH profiles (table_name, row_count, profile) AS (
    SELECT 'accounts', count(*), unnest([
        ('id', count(id), NULL::BIGINT), ('username', count(username), max(strlen(username))),
        ('email', count(email), max(strlen(email))), ('password', count(password), max(strlen(password))),
        ('biography', count(biography), max(strlen(biography))),
        ('profile_picture', count(profile_picture), max(octet_length(profile_picture))),
        ('status', count(status), max(strlen(status))), ('views', count(views), NULL::BIGINT),
        ('followers', count(followers), NULL::BIGINT), ('streaming_id', count(streaming_id), NULL::BIGINT),
        ('watching_id', count(watching_id), NULL::BIGINT), ('team_id', count(team_id), NULL::BIGINT)])
    FROM accounts
    UNION ALL
    SELECT 'media', count(*), unnest([
        ('id', count(id), NULL::BIGINT), ('file_id', count(file_id), max(strlen(file_id))),
        ('title', count(title), max(strlen(title))), ('begin_at', count(begin_at), NULL::BIGINT),
        ('end_at', count(end_at), NULL::BIGINT), ('published', count(published), NULL::BIGINT),
        ('views', count(views), NULL::BIGINT), ('viewers', count(viewers), NULL::BIGINT),
        ('chat_mode', count(chat_mode), max(strlen(chat_mode))),
        ('chat_mode_age', count(chat_mode_age), NULL::BIGINT),
        ('streamer_id', count(streamer_id), NULL::BIGINT), ('category_id', count(category_id), NULL::BIGINT),
        ('tags', count(tags), NULL::BIGINT)])
    FROM media
    UNION ALL
    SELECT 'categories', count(*), unnest([
        ('id', count(id), NULL::BIGINT), ('name', count(name), max(strlen(name))),
        ('tags', count(tags), NULL::BIGINT)])
    FROM categories
    UNION ALL
    SELECT 'teams', count(*), unnest([
        ('id', count(id), NULL::BIGINT), ('name', count(name), max(strlen(name))),
        ('description', count(description), max(strlen(description)))])
    FROM teams
    UNION ALL
    SELECT 'planned_events', count(*), unnest([
        ('id', count(id), NULL::BIGINT), ('name', count(name), max(strlen(name))),
        ('description', count(description), max(strlen(description))),
        ('begin_at', count(begin_at), NULL::BIGINT), ('end_at', count(end_at), NULL::BIGINT),
        ('streamer_id', count(streamer_id), NULL::BIGINT), ('category_id', count(category_id), NULL::BIGINT)])
    FROM planned_events
    UNION ALL
    SELECT 'clips', count(*), unnest([
        ('id', count(id), NULL::BIGINT), ('begin_at', count(begin_at), NULL::BIGINT),
        ('end_at', count(end_at), NULL::BIGINT), ('views', count(views), NULL::BIGINT),
        ('create_at', count(create_at), NULL::BIGINT), ('creator_id', count(creator_id), NULL::BIGINT),
        ('media_id', count(media_id), NULL::BIGINT)])
    FROM clips
    UNION ALL
    SELECT 'user_follows', count(*), unnest([
        ('follower_id', count(follower_id), NULL::BIGINT), ('streamer_id', count(streamer_id), NULL::BIGINT),
        ('begin_at', count(begin_at), NULL::BIGINT)])
    FROM user_follows
    UNION ALL
    SELECT 'category_follows', count(*), unnest([
        ('follower_id', count(follower_id), NULL::BIGINT), ('category_id', count(category_id), NULL::BIGINT)])
    FROM category_follows
    UNION ALL
    SELECT 'friendships', count(*), unnest([
        ('sender_id', count(sender_id), NULL::BIGINT), ('receiver_id', count(receiver_id), NULL::BIGINT),
        ('accepted', count(accepted), NULL::BIGINT)])
    FROM friendships
    UNION ALL
    SELECT 'subscriptions', count(*), unnest([
        ('follower_id', count(follower_id), NULL::BIGINT), ('streamer_id', count(streamer_id), NULL::BIGINT),
        ('begin_at', count(begin_at), NULL::BIGINT), ('tier', count(tier), max(strlen(tier)))])
    FROM subscriptions
    UNION ALL
    SELECT 'messages', count(*), unnest([
        ('id', count(id), NULL::BIGINT), ('text', count(text), max(strlen(text))),
        ('sent_at', count(sent_at), NULL::BIGINT), ('sender_id', count(sender_id), NULL::BIGINT),
        ('media_id', count(media_id), NULL::BIGINT)])
    FROM messages
)
SELECT table_name, profile[1] AS column_name, row_count, row_count - profile[2] AS null_count, profile[3] AS max_bytes
FROM profiles
