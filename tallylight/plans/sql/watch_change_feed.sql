WITH feed AS (
    SELECT seq, ts, user_id,
           lag(media_id, 1, watching_id) OVER (PARTITION BY user_id ORDER BY seq) AS old_media_id,
           media_id AS new_media_id
    FROM (SELECT DISTINCT seq, ts, user_id, media_id FROM call_log WHERE op = 'watch')
    JOIN accounts a ON a.id = user_id
    WHERE media_id IS NULL OR media_id IN (SELECT id FROM media)
    QUALIFY old_media_id IS DISTINCT FROM new_media_id
)
SELECT * FROM feed
