WITH lines AS (
    SELECT DISTINCT id, media_id, sender_id, sent_at
    FROM messages
    WHERE sent_at IS NOT NULL AND media_id IN (SELECT id FROM media)
), minutes AS (
    SELECT media_id, sent_at AS peak_start,
           count(*) OVER ahead AS peak_messages,
           count(DISTINCT sender_id) OVER ahead AS peak_senders,
           count(*) OVER (PARTITION BY media_id) AS total_messages
    FROM lines
    WINDOW ahead AS (PARTITION BY media_id ORDER BY sent_at RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING)
), peaks AS (
    SELECT * FROM minutes QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY peak_messages DESC, peak_start) = 1
)
SELECT p.*,
       EXISTS (
           SELECT 1 FROM clips c
           WHERE c.media_id = p.media_id AND begin_at < end_at
             AND begin_at < peak_start + INTERVAL 60 SECONDS AND end_at > peak_start
       ) AS clipped
FROM peaks p
