SELECT c.id AS clip_id, c.media_id, count(DISTINCT l.id) AS message_count,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM clips c
LEFT JOIN messages l ON l.media_id = c.media_id AND sent_at >= begin_at AND sent_at < end_at
GROUP BY ALL
