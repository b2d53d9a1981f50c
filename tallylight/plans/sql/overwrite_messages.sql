SELECT sent_at::DATE AS sent_date, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(strlen(text))::BIGINT AS text_bytes
FROM (SELECT DISTINCT * FROM messages)
WHERE strlen(text) <= 255 AND sent_at IS NOT NULL
GROUP BY 1
