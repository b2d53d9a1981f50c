WITH endings AS (
    SELECT media_id, max(seq) AS seq FROM call_log WHERE op = 'end_live' AND publish IS NOT NULL
      AND media_id IN (SELECT id FROM media)
    GROUP BY media_id
), last_watches AS (
    SELECT DISTINCT user_id, seq, media_id
    FROM call_log
    WHERE op = 'watch' AND (media_id IS NULL OR media_id IN (SELECT id FROM media))
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
), watching AS (
    SELECT id, status, media_id
    FROM (
        SELECT id, status, seq, CASE WHEN seq IS NULL THEN watching_id ELSE media_id END AS media_id
        FROM accounts
        LEFT JOIN last_watches ON user_id = id
    ) w
    WHERE NOT EXISTS (SELECT 1 FROM endings e WHERE e.media_id = w.media_id AND (w.seq IS NULL OR e.seq > w.seq))
), shows AS (
    SELECT id, streamer_id, category_id, end_at IS NULL AND id NOT IN (SELECT media_id FROM endings) AS is_live,
           coalesce(viewers, 0)
           + (SELECT count(*) FROM watching WHERE media_id = m.id)
           - (SELECT count(*) FROM accounts WHERE watching_id = m.id) AS viewers,
           streamer_id IN (SELECT id FROM accounts) AS has_streamer,
           category_id IN (SELECT id FROM categories) AS has_category
    FROM media m
), last_wishes AS (
    SELECT user_id, peer_id, arg_max(op, seq) AS op
    FROM call_log
    WHERE op = 'unfollow'
       OR (op = 'follow' AND user_id IN (SELECT id FROM accounts) AND peer_id IN (SELECT id FROM accounts))
    GROUP BY user_id, peer_id
), follows AS (
    (SELECT follower_id, streamer_id FROM user_follows EXCEPT SELECT user_id, peer_id FROM last_wishes)
    UNION
    SELECT user_id, peer_id FROM last_wishes WHERE op = 'follow'
), friends (user_id, friend_id) AS (
    SELECT sender_id, receiver_id FROM friendships WHERE accepted
    UNION
    SELECT receiver_id, sender_id FROM friendships WHERE accepted
)
SELECT 'category_viewers' AS lookup, category_id AS subject_id, category_id AS item_id, sum(viewers)::BIGINT AS value
FROM shows WHERE has_category GROUP BY category_id
UNION ALL (
    SELECT 'search_top_followed_live', follower_id, id, viewers
    FROM follows JOIN shows USING (streamer_id)
    WHERE is_live AND has_streamer
    QUALIFY row_number() OVER (PARTITION BY follower_id ORDER BY viewers DESC, id) <= 10
)
UNION ALL (
    SELECT 'search_top_live_by_category', category_id, id, viewers
    FROM shows
    WHERE has_category
    QUALIFY is_live AND row_number() OVER (PARTITION BY category_id ORDER BY viewers DESC, id) = 1
)
UNION ALL
SELECT 'search_friends_watching', user_id, friend_id, media_id
FROM friends JOIN watching w ON w.id = friend_id JOIN shows s ON s.id = media_id
WHERE status = 'online' AND has_streamer AND has_category
UNION ALL
SELECT 'followers', id, id,
       coalesce(followers, 0)
       + (SELECT count(*) FROM follows WHERE streamer_id = id)
       - (SELECT count(DISTINCT follower_id) FROM user_follows WHERE streamer_id = id)
FROM accounts
