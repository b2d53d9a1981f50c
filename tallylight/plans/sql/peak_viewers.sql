WITH feed AS (
    SELECT seq, ts, user_id,
           lag(media_id, 1, watching_id) OVER (PARTITION BY user_id ORDER BY seq) AS old_media_id,
           media_id AS new_media_id
    FROM (SELECT DISTINCT seq, ts, user_id, media_id FROM call_log WHERE op = 'watch')
    JOIN accounts a ON a.id = user_id
    WHERE media_id IS NULL OR media_id IN (SELECT id FROM media)
    QUALIFY old_media_id IS DISTINCT FROM new_media_id
), course AS (
    SELECT media_id, seq, ts, coalesce(viewers, 0) AS initial,
           (coalesce(viewers, 0) + sum(step) OVER (PARTITION BY media_id ORDER BY seq))::BIGINT AS counter
    FROM (SELECT seq, ts, unnest([old_media_id, new_media_id]) AS media_id, unnest([-1, 1]) AS step FROM feed)
    JOIN media ON id = media_id
)
SELECT media_id, greatest(max(counter), initial) AS peak_viewers,
       first(seq ORDER BY counter DESC, seq) FILTER (counter > initial) AS peak_seq,
       first(ts ORDER BY counter DESC, seq) FILTER (counter > initial) AS peak_at,
       arg_max(counter, seq) AS final_viewers
FROM course
GROUP BY media_id, initial
