-- A pair ends up with the stored row or the valid follow that comes first after its last unfollow.
WITH additions AS (
    SELECT follower_id, streamer_id, begin_at, NULL::BIGINT AS seq FROM user_follows
    UNION
    SELECT user_id, peer_id, ts, seq
    FROM call_log
    WHERE op = 'follow' AND user_id IN (SELECT id FROM accounts) AND peer_id IN (SELECT id FROM accounts)
), present AS (
    SELECT follower_id, streamer_id, begin_at
    FROM additions a
    WHERE NOT EXISTS (
        SELECT 1 FROM call_log u
        WHERE op = 'unfollow' AND user_id = follower_id AND peer_id = streamer_id AND (a.seq IS NULL OR u.seq > a.seq))
    QUALIFY row_number() OVER (PARTITION BY follower_id, streamer_id ORDER BY seq NULLS FIRST) = 1
)
SELECT p.*,
       (SELECT coalesce(followers, 0) FROM accounts WHERE id = p.streamer_id)
       + count(*) OVER (PARTITION BY p.streamer_id)
       - (SELECT count(DISTINCT follower_id) FROM user_follows f WHERE f.streamer_id = p.streamer_id)
           AS streamer_followers
FROM present p
