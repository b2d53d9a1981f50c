WITH calls AS (
    SELECT DISTINCT * FROM call_log
), endings AS (
    SELECT * FROM calls WHERE op = 'end_live' AND publish IS NOT NULL
), attempts AS (
    SELECT c.*, m.streamer_id, m.end_at, chat_mode, chat_mode_age
    FROM calls c
    LEFT JOIN media m ON m.id = media_id
    WHERE op = 'post_message'
), additions AS (
    SELECT follower_id, streamer_id, begin_at, NULL::BIGINT AS seq FROM user_follows
    UNION
    SELECT user_id, peer_id, ts, seq FROM calls WHERE op = 'follow' AND peer_id IN (SELECT id FROM accounts)
), access AS (
    -- The follow in force is the first one that no unfollow separates from the attempt.
    SELECT p.seq, f.begin_at AS since
    FROM attempts p
    JOIN additions f ON f.follower_id = p.user_id AND f.streamer_id = p.streamer_id
    WHERE chat_mode = 'follow_only' AND coalesce(f.seq < p.seq, true) AND NOT EXISTS (
        SELECT 1 FROM calls u
        WHERE u.op = 'unfollow' AND u.user_id = p.user_id AND u.peer_id = p.streamer_id
          AND u.seq < p.seq AND coalesce(u.seq > f.seq, true))
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY f.seq NULLS FIRST) = 1
    UNION
    SELECT p.seq, s.begin_at
    FROM attempts p
    JOIN subscriptions s ON s.follower_id = p.user_id AND s.streamer_id = p.streamer_id
    WHERE chat_mode <> 'follow_only'
), verdicts AS (
    SELECT seq, media_id,
           (user_id IN (SELECT id FROM accounts) AND length(text) <= 128 AND strlen(text) <= 255
            AND streamer_id IS NOT NULL AND end_at IS NULL
            AND NOT EXISTS (SELECT 1 FROM endings e WHERE e.media_id = p.media_id AND e.seq < p.seq)
            AND (chat_mode IS NULL
                 OR (since IS NOT NULL AND coalesce(date_diff('second', since, ts) >= chat_mode_age, true)))
           ) IS TRUE AS allowed
    FROM attempts p
    LEFT JOIN access USING (seq)
), last_watches AS (
    SELECT user_id, seq, media_id
    FROM calls
    WHERE op = 'watch' AND (media_id IS NULL OR media_id IN (SELECT id FROM media))
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
), watching AS (
    SELECT media_id
    FROM (
        SELECT w.seq, CASE WHEN w.seq IS NULL THEN watching_id ELSE w.media_id END AS media_id
        FROM accounts
        LEFT JOIN last_watches w ON user_id = id
    ) w
    WHERE NOT EXISTS (SELECT 1 FROM endings e WHERE e.media_id = w.media_id AND (w.seq IS NULL OR e.seq > w.seq))
)
SELECT id, coalesce(e.ts, end_at) AS end_at, coalesce(e.publish, published) AS published,
       (SELECT count(*) FROM watching w WHERE w.media_id = m.id) AS watchers,
       coalesce(viewers, 0)
       + (SELECT count(*) FROM watching w WHERE w.media_id = m.id)
       - (SELECT count(*) FROM accounts WHERE watching_id = m.id) AS viewers,
       (SELECT count(*) FROM verdicts v WHERE v.media_id = m.id AND allowed) AS new_messages
FROM media m
LEFT JOIN (SELECT * FROM endings QUALIFY seq = max(seq) OVER (PARTITION BY media_id)) e ON e.media_id = m.id
