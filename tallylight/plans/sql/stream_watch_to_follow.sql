SELECT f.seq AS follow_seq, f.user_id, m.streamer_id, w.seq AS watch_seq, w.media_id,
       date_diff('second', w.ts, f.ts) AS wait_seconds
FROM call_log w
JOIN media m ON m.id = w.media_id
JOIN call_log f ON f.user_id = w.user_id AND f.peer_id = m.streamer_id AND f.seq > w.seq
WHERE w.op = 'watch' AND f.op = 'follow' AND wait_seconds BETWEEN 0 AND 3600
QUALIFY row_number() OVER (PARTITION BY f.seq ORDER BY w.seq DESC) = 1
