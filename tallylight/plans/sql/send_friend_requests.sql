WITH calls AS (
    SELECT DISTINCT seq, user_id, peer_id, list_sort([user_id, peer_id]) AS pair
    FROM call_log
    WHERE op = 'friend_request'
), verdicts AS (
    SELECT seq, user_id, peer_id,
           CASE
               WHEN (user_id IN (SELECT id FROM accounts) AND peer_id IN (SELECT id FROM accounts)) IS NOT TRUE
                   THEN 'invalid_row'
               WHEN seq > min(seq) OVER (PARTITION BY pair) THEN 'exists'
               WHEN pair IN (SELECT list_sort([sender_id, receiver_id]) FROM friendships) THEN 'exists'
               ELSE 'ok'
           END AS reason
    FROM calls
)
SELECT seq, user_id AS sender_id, peer_id AS receiver_id, reason = 'ok' AS created, reason FROM verdicts
