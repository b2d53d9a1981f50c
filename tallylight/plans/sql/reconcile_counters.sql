WITH counted AS (
    SELECT 'viewers' AS counter, id, viewers AS "stored",
           (SELECT count(*) FROM accounts a WHERE a.watching_id = m.id) AS actual
    FROM media m
    UNION ALL
    SELECT 'followers', id, followers, (SELECT count(DISTINCT follower_id) FROM user_follows WHERE streamer_id = id)
    FROM accounts
)
SELECT *, coalesce("stored", 0) - actual AS drift FROM counted
