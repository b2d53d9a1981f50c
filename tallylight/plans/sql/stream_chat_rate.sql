SELECT media_id, window_start, count(DISTINCT seq) AS attempts, count(DISTINCT user_id) AS senders
FROM (
    SELECT seq, media_id, user_id,
           time_bucket(INTERVAL 5 MINUTES, unnest([ts, ts - INTERVAL 5 MINUTES])) AS window_start
    FROM call_log
    WHERE op = 'post_message' AND media_id IS NOT NULL
)
GROUP BY ALL
