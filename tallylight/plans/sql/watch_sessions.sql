WITH calls AS (
    SELECT DISTINCT seq, ts, user_id, media_id
    FROM call_log
    WHERE op = 'watch' AND user_id IN (SELECT id FROM accounts)
      AND (media_id IS NULL OR media_id IN (SELECT id FROM media))
), switches AS (
    SELECT * FROM calls QUALIFY media_id IS DISTINCT FROM lag(media_id) OVER (PARTITION BY user_id ORDER BY seq)
)
SELECT seq AS start_seq, user_id, media_id, ts AS started_at, lead(ts) OVER calls_of_user AS ended_at,
       CASE WHEN ended_at < ts THEN 0 ELSE date_diff('second', ts, ended_at) END AS watch_seconds,
       lead(media_id) OVER calls_of_user AS next_media_id
FROM switches
WINDOW calls_of_user AS (PARTITION BY user_id ORDER BY seq)
QUALIFY media_id IS NOT NULL
