WITH positions AS (
    SELECT a.watching_id AS old_id, c.media_id AS new_id
    FROM call_log c
    JOIN accounts a ON a.id = c.user_id
    WHERE op = 'watch' AND (c.media_id IS NULL OR c.media_id IN (SELECT id FROM media))
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
), traffic AS (
    SELECT id, viewers,
           (SELECT count(*) FROM positions WHERE new_id = id AND old_id IS DISTINCT FROM new_id) AS joined,
           (SELECT count(*) FROM positions WHERE old_id = id AND old_id IS DISTINCT FROM new_id) AS departed
    FROM media
)
SELECT id, joined, departed, coalesce(viewers, 0) + joined - departed AS viewers FROM traffic
