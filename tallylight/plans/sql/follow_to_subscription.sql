SELECT date_trunc('month', f.begin_at)::DATE AS month_start,
       count(*) AS follows,
       count(s.begin_at) AS converted,
       count(s.begin_at) / count(*) AS conversion_rate,
       median(date_diff('second', f.begin_at, s.begin_at))::DOUBLE AS median_wait_seconds
FROM (SELECT DISTINCT * FROM user_follows WHERE begin_at IS NOT NULL) f
LEFT JOIN (SELECT DISTINCT * FROM subscriptions) s
    ON s.follower_id = f.follower_id AND s.streamer_id = f.streamer_id AND s.begin_at >= f.begin_at
GROUP BY 1
