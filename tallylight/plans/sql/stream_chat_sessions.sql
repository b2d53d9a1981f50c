WITH gaps AS (
    SELECT *, date_diff('second', lag(sent_at) OVER (PARTITION BY sender_id, media_id ORDER BY sent_at), sent_at) AS gap
    FROM (SELECT DISTINCT id, sender_id, media_id, sent_at FROM messages WHERE sent_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY sender_id, media_id ORDER BY sent_at) AS session_number
    FROM gaps
)
SELECT sender_id, media_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS message_count
FROM numbered
GROUP BY sender_id, media_id, session_number
