WITH reasons AS (
    SELECT follower_id AS user_id, e.id AS event_id, e.begin_at, 'streamer' AS reason
    FROM user_follows JOIN planned_events e USING (streamer_id)
    UNION
    SELECT follower_id, e.id, e.begin_at, 'category' FROM category_follows JOIN planned_events e USING (category_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY begin_at, event_id)::INT AS place,
       event_id, begin_at, CASE WHEN count(*) = 2 THEN 'both' ELSE min(reason) END AS via
FROM reasons
WHERE begin_at >= TIMESTAMP '2024-06-01' AND user_id IN (SELECT id FROM accounts)
GROUP BY user_id, event_id, begin_at
QUALIFY place <= 5
