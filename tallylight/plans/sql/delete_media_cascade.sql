SELECT m.id AS media_id,
       (SELECT count(DISTINCT l.id) FROM messages l WHERE l.media_id = m.id) AS messages_deleted,
       (SELECT count(*) FROM clips c WHERE c.media_id = m.id) AS clips_deleted,
       coalesce(len(list_distinct([lower(translate(tag, 'ςİ', 'σi')) FOR tag IN tags])), 0) AS tags_detached,
       (SELECT count(*) FROM accounts WHERE watching_id = m.id) AS watchers_cleared,
       (SELECT count(*) FROM accounts WHERE streaming_id = m.id) AS streamers_cleared
FROM media m
WHERE m.id IN (SELECT media_id FROM call_log WHERE op = 'delete_media')
