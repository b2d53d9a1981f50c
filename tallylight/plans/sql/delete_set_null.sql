WITH taken_down AS (
    SELECT id FROM media WHERE id IN (SELECT media_id FROM call_log WHERE op = 'delete_media')
), disbanded AS (
    SELECT id FROM teams WHERE id IN (SELECT team_id FROM call_log WHERE op = 'delete_team')
)
SELECT a.id, nullif(streaming_id, s.id) AS streaming_id, nullif(watching_id, w.id) AS watching_id,
       nullif(team_id, t.id) AS team_id, list_count([s.id, w.id, t.id])::INT AS cleared
FROM accounts a
LEFT JOIN taken_down s ON s.id = a.streaming_id
LEFT JOIN taken_down w ON w.id = a.watching_id
LEFT JOIN disbanded t ON t.id = a.team_id
