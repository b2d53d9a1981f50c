SELECT c.id, c.name,
       coalesce(sum(m.viewers), 0)::BIGINT AS views,
       coalesce(sum(m.viewers) FILTER (m.end_at IS NULL), 0)::BIGINT AS live_viewers
FROM categories c
JOIN media m ON m.category_id = c.id
GROUP BY ALL
