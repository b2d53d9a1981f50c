WITH leaders AS (
    SELECT * FROM media
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY coalesce(viewers, 0) DESC, id) = 1
)
SELECT category_id, c.name AS category_name, leaders.id AS media_id, title
FROM leaders
JOIN categories c ON c.id = category_id
WHERE end_at IS NULL
