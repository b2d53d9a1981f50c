WITH positions AS (
    SELECT a.watching_id AS old_id, c.media_id AS new_id
    FROM call_log c
    JOIN accounts a ON a.id = c.user_id
    WHERE op = 'watch' AND (c.media_id IS NULL OR c.media_id IN (SELECT id FROM media))
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
)
SELECT id AS media_id,
       coalesce(viewers, 0)
       + (SELECT count(*) FROM positions WHERE new_id = id)
       - (SELECT count(*) FROM positions WHERE old_id = id) AS viewers
FROM media
