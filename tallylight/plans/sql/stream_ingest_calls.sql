WITH judged AS (
    SELECT DISTINCT seq, ts, op,
           CASE
               WHEN op IN ('watch', 'friends_watching', 'top_followed_live', 'delete_user') THEN user_id IS NOT NULL
               WHEN op IN ('follow', 'unfollow', 'friend_request') THEN user_id IS NOT NULL AND peer_id IS NOT NULL
               WHEN op = 'post_message' THEN user_id IS NOT NULL AND media_id IS NOT NULL AND text IS NOT NULL
               WHEN op = 'end_live' THEN media_id IS NOT NULL AND publish IS NOT NULL
               WHEN op IN ('search_media', 'delete_tag') THEN text IS NOT NULL
               WHEN op IN ('category_viewers', 'delete_category') THEN category_id IS NOT NULL
               WHEN op = 'delete_media' THEN media_id IS NOT NULL
               WHEN op = 'delete_team' THEN team_id IS NOT NULL
               ELSE false
           END AS is_sound
    FROM call_log
)
SELECT ts::DATE AS call_date, op, count(*) FILTER (is_sound) AS accepted, count(*) FILTER (NOT is_sound) AS quarantined
FROM judged
GROUP BY ALL
