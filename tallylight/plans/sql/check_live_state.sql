SELECT 'accounts' AS table_name, 'streaming_ended' AS rule, id
FROM accounts WHERE streaming_id IN (SELECT id FROM media WHERE end_at IS NOT NULL)
UNION ALL
SELECT 'accounts', 'watching_ended', id
FROM accounts WHERE watching_id IN (SELECT id FROM media WHERE end_at IS NOT NULL)
UNION ALL
SELECT 'accounts', 'streaming_other', a.id
FROM accounts a JOIN media m ON m.id = a.streaming_id WHERE m.streamer_id <> a.id
UNION ALL
SELECT 'accounts', 'watching_offline', id FROM accounts WHERE status = 'offline' AND watching_id IS NOT NULL
UNION ALL
SELECT 'media', 'extra_live', id FROM media WHERE end_at IS NULL QUALIFY id < max(id) OVER (PARTITION BY streamer_id)
UNION ALL
SELECT 'media', 'reversed', id FROM media WHERE end_at < begin_at
UNION ALL
SELECT 'clips', 'reversed', id FROM clips WHERE end_at < begin_at
UNION ALL
SELECT 'planned_events', 'reversed', id FROM planned_events WHERE end_at < begin_at
UNION ALL
SELECT 'clips', 'outside_media', c.id
FROM clips c JOIN media m ON m.id = c.media_id WHERE c.begin_at < m.begin_at OR c.end_at > m.end_at
