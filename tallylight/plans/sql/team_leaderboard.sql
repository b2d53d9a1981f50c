WITH measured AS (
    SELECT t.id AS team_id, name,
           (SELECT count(*) FROM accounts a WHERE a.team_id = t.id) AS members,
           (SELECT count(DISTINCT follower_id)
            FROM user_follows JOIN accounts a ON a.id = streamer_id WHERE a.team_id = t.id) AS reach,
           (SELECT count(DISTINCT follower_id)
            FROM subscriptions JOIN accounts a ON a.id = streamer_id WHERE a.team_id = t.id) AS subscribers,
           (SELECT coalesce(sum(viewers), 0)::BIGINT
            FROM media JOIN accounts a ON a.id = streamer_id WHERE a.team_id = t.id AND end_at IS NULL) AS live_viewers
    FROM teams t
)
SELECT *, rank() OVER (ORDER BY reach DESC) AS place FROM measured
