WITH on_air AS (
    SELECT id AS media_id, streamer_id, category_id, coalesce(viewers, 0) AS viewers FROM media WHERE end_at IS NULL
), friends AS (
    SELECT DISTINCT unnest([sender_id, receiver_id]) AS user_id, unnest([receiver_id, sender_id]) AS friend_id
    FROM friendships
    WHERE accepted AND sender_id <> receiver_id
), reasons AS (
    SELECT follower_id AS user_id, media_id, viewers, 'streamer' AS reason
    FROM user_follows JOIN on_air USING (streamer_id)
    UNION ALL
    SELECT follower_id, media_id, viewers, 'category' FROM category_follows JOIN on_air USING (category_id)
    UNION ALL
    SELECT user_id, media_id, viewers, 'friend'
    FROM friends
    JOIN accounts a ON a.id = friend_id AND a.status = 'online'
    JOIN on_air ON media_id = a.watching_id
), candidates AS (
    SELECT user_id, media_id,
           bool_or(reason = 'streamer') AS follows_streamer,
           bool_or(reason = 'category') AS follows_category,
           count(*) FILTER (reason = 'friend') AS friends_watching,
           viewers
    FROM reasons
    WHERE user_id IN (SELECT id FROM accounts)
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY follows_streamer DESC, friends_watching DESC, viewers DESC, media_id
       )::INT AS place,
       * EXCLUDE (user_id)
FROM candidates
QUALIFY place <= 10
