SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY coalesce(c.views, 0) DESC, c.id)::INT AS place,
       c.id AS clip_id, coalesce(c.views, 0) AS views, media_id, title, a.username AS creator_username
FROM clips c
JOIN media m ON m.id = c.media_id
LEFT JOIN accounts a ON a.id = c.creator_id
WHERE (m.end_at IS NULL OR m.published) AND category_id IN (SELECT id FROM categories)
QUALIFY place <= 10
