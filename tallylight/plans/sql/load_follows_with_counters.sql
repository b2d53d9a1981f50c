SELECT a.id, count(f.begin_at) AS loaded_follows, coalesce(a.followers, 0) + count(f.begin_at) AS followers
FROM accounts a
LEFT JOIN (SELECT DISTINCT * FROM user_follows) f ON f.streamer_id = a.id
GROUP BY a.id, a.followers
