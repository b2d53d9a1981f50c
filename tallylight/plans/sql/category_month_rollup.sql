SELECT ['month', 'category', 'all'][1 + grouping(month_start) + grouping(category_id)] AS grain,
       category_id, month_start,
       count(*) AS broadcasts,
       count(DISTINCT streamer_id) AS streamers,
       count(end_at) FILTER (published) AS videos,
       coalesce(sum(greatest(date_diff('second', begin_at, end_at), 0)), 0)::BIGINT AS aired_seconds,
       coalesce(sum(views), 0)::BIGINT AS views
FROM (SELECT *, date_trunc('month', begin_at)::DATE AS month_start FROM media)
WHERE begin_at IS NOT NULL AND category_id IN (SELECT id FROM categories)
GROUP BY ROLLUP (category_id, month_start)
