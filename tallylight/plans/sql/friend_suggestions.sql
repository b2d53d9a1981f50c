WITH links AS (
    SELECT unnest([sender_id, receiver_id]) AS user_id, unnest([receiver_id, sender_id]) AS other_id, accepted
    FROM friendships
), friends AS (
    SELECT DISTINCT user_id, other_id
    FROM links
    WHERE accepted AND user_id <> other_id
      AND user_id IN (SELECT id FROM accounts) AND other_id IN (SELECT id FROM accounts)
), mutual AS (
    SELECT a.user_id, b.other_id, count(*) AS mutual_friends
    FROM friends a
    JOIN friends b ON b.user_id = a.other_id AND b.other_id <> a.user_id
    GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY mutual_friends DESC, other_id)::INT AS place,
       other_id AS suggested_id, mutual_friends
FROM mutual
ANTI JOIN links USING (user_id, other_id)
QUALIFY place <= 5
