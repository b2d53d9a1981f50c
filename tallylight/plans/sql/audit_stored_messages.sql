WITH lines AS (
    SELECT DISTINCT l.id, l.media_id, l.sender_id, l.sent_at, m.id AS found_id, m.end_at, chat_mode, chat_mode_age,
           CASE chat_mode WHEN 'follow_only' THEN f.begin_at ELSE s.begin_at END AS since
    FROM messages l
    LEFT JOIN media m ON m.id = l.media_id
    LEFT JOIN user_follows f ON f.follower_id = l.sender_id AND f.streamer_id = m.streamer_id AND f.begin_at <= sent_at
    LEFT JOIN subscriptions s ON s.follower_id = l.sender_id AND s.streamer_id = m.streamer_id AND s.begin_at <= sent_at
    WHERE sent_at IS NOT NULL
)
SELECT id, media_id, sender_id,
       CASE
           WHEN found_id IS NULL THEN 'unknown_media'
           WHEN end_at <= sent_at THEN 'ended'
           WHEN chat_mode IS NULL THEN NULL
           WHEN since IS NULL THEN CASE chat_mode WHEN 'follow_only' THEN 'not_follower' ELSE 'not_subscriber' END
           WHEN date_diff('second', since, sent_at) < chat_mode_age THEN 'too_recent'
       END AS reason
FROM lines
WHERE reason IS NOT NULL
