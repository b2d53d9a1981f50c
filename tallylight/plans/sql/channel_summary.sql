WITH chat AS (
    SELECT l.id, sender_id, streamer_id FROM messages l JOIN media m ON m.id = l.media_id
), tiers AS (
    SELECT DISTINCT follower_id, streamer_id, tier FROM subscriptions
), aired AS (
    SELECT streamer_id, count(*) AS broadcasts, count(*) FILTER (end_at IS NULL) AS lives,
           sum(greatest(date_diff('second', begin_at, end_at), 0))::BIGINT AS aired_seconds
    FROM media
    GROUP BY streamer_id
)
SELECT a.id AS streamer_id, username, broadcasts, lives, aired_seconds,
       (SELECT count(DISTINCT follower_id) FROM user_follows f WHERE f.streamer_id = a.id) AS follower_count,
       (SELECT count(*) FROM tiers t WHERE t.streamer_id = a.id AND tier = '1') AS tier1,
       (SELECT count(*) FROM tiers t WHERE t.streamer_id = a.id AND tier = '2') AS tier2,
       (SELECT count(*) FROM tiers t WHERE t.streamer_id = a.id AND tier = '3') AS tier3,
       (SELECT count(DISTINCT chat.id) FROM chat WHERE chat.streamer_id = a.id) AS message_count,
       (SELECT count(DISTINCT sender_id) FROM chat WHERE chat.streamer_id = a.id) AS chatters,
       (SELECT coalesce(sum(c.views), 0)::BIGINT
        FROM clips c JOIN media m ON m.id = c.media_id WHERE m.streamer_id = a.id) AS clip_views
FROM accounts a
JOIN aired ON aired.streamer_id = a.id
