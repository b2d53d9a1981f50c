SELECT user_id AS sender_id, peer_id AS receiver_id, seq, false AS accepted
FROM call_log
WHERE op = 'friend_request' AND user_id IN (SELECT id FROM accounts) AND peer_id IN (SELECT id FROM accounts)
  AND list_sort([user_id, peer_id]) NOT IN (SELECT list_sort([f.sender_id, f.receiver_id]) FROM friendships f)
QUALIFY row_number() OVER (PARTITION BY list_sort([user_id, peer_id]) ORDER BY seq) = 1
