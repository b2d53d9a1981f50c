WITH erased AS (
    SELECT id FROM accounts WHERE id IN (SELECT user_id FROM call_log WHERE op = 'delete_user')
), counters AS (
    SELECT 'viewers' AS counter, id, viewers AS "stored" FROM media WHERE streamer_id NOT IN (FROM erased)
    UNION ALL
    SELECT 'followers', id, followers FROM accounts WHERE id NOT IN (FROM erased)
), counted AS (
    SELECT 'viewers' AS counter, watching_id AS id, a.id AS user_id FROM accounts a
    UNION
    SELECT 'followers', streamer_id, follower_id FROM user_follows
)
SELECT counter, id, "stored",
       count(user_id) FILTER (user_id NOT IN (FROM erased)) AS repaired,
       count(user_id) FILTER (user_id IN (FROM erased)) AS lost_by_delete
FROM counters
LEFT JOIN counted USING (counter, id)
GROUP BY counter, id, "stored"
HAVING "stored" IS DISTINCT FROM repaired
