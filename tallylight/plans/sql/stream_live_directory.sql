WITH positions AS (
    SELECT a.watching_id AS old_id, c.media_id AS new_id
    FROM call_log c
    JOIN accounts a ON a.id = c.user_id
    WHERE op = 'watch' AND (c.media_id IS NULL OR c.media_id IN (SELECT id FROM media))
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
), on_air AS (
    SELECT id, category_id,
           coalesce(viewers, 0)
           + (SELECT count(*) FROM positions WHERE new_id = id)
           - (SELECT count(*) FROM positions WHERE old_id = id) AS counter
    FROM media m
    WHERE end_at IS NULL AND category_id IN (SELECT id FROM categories)
      AND NOT EXISTS (SELECT 1 FROM call_log WHERE op = 'end_live' AND publish IS NOT NULL AND media_id = m.id)
)
SELECT category_id, count(*) AS lives, sum(counter)::BIGINT AS live_viewers,
       first(id ORDER BY counter DESC, id) AS top_media_id, max(counter) AS top_viewers
FROM on_air
GROUP BY category_id
