WITH on_air AS (
    SELECT category_id, id AS media_id, title, coalesce(viewers, 0) AS viewers FROM media WHERE end_at IS NULL
)
SELECT category_id, c.name AS category_name, media_id, title, viewers,
       count(*) OVER category AS lives,
       CASE WHEN sum(viewers) OVER category > 0 THEN viewers / sum(viewers) OVER category END AS audience_share
FROM on_air
JOIN categories c ON c.id = category_id
WINDOW category AS (PARTITION BY category_id)
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY viewers DESC, media_id) = 1
