WITH attempts AS (
    SELECT DISTINCT seq, ts, user_id, media_id, text, a.id AS account_id, m.id AS found_id, m.end_at,
           chat_mode, chat_mode_age, CASE chat_mode WHEN 'follow_only' THEN f.begin_at ELSE s.begin_at END AS since
    FROM call_log
    LEFT JOIN accounts a ON a.id = user_id
    LEFT JOIN media m ON m.id = media_id
    LEFT JOIN user_follows f ON f.follower_id = user_id AND f.streamer_id = m.streamer_id
    LEFT JOIN subscriptions s ON s.follower_id = user_id AND s.streamer_id = m.streamer_id
    WHERE op = 'post_message'
), verdicts AS (
    SELECT *,
           CASE
               WHEN length(text) > 128 THEN 'text_too_long'
               WHEN found_id IS NULL THEN 'unknown_media'
               WHEN end_at IS NOT NULL THEN 'ended'
               WHEN chat_mode = 'follow_only' AND since IS NULL THEN 'not_follower'
               WHEN chat_mode IS NOT NULL AND since IS NULL THEN 'not_subscriber'
               WHEN chat_mode IS NOT NULL AND date_diff('second', since, ts) < chat_mode_age THEN 'too_recent'
               WHEN text IS NULL OR strlen(text) > 255 OR account_id IS NULL THEN 'invalid_row'
               ELSE 'ok'
           END AS reason
    FROM attempts
)
SELECT seq, (SELECT greatest(max(id), 0) FROM messages) + row_number() OVER (ORDER BY seq) AS id,
       text, ts AS sent_at, user_id AS sender_id, media_id
FROM verdicts
WHERE reason = 'ok'
