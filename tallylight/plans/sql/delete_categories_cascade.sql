WITH retired AS (
    SELECT id FROM categories WHERE id IN (SELECT category_id FROM call_log WHERE op = 'delete_category')
), taken_down AS (
    SELECT id FROM media WHERE category_id IN (FROM retired)
), counts (table_name, all_rows, deleted_rows, changed_rows) AS (
    SELECT 'accounts', count(*), 0,
           count(*) FILTER (streaming_id IN (FROM taken_down) OR watching_id IN (FROM taken_down))
    FROM accounts
    UNION ALL
    SELECT 'categories', count(*), count(*) FILTER (id IN (FROM retired)), 0 FROM categories
    UNION ALL
    SELECT 'media', count(*), count(*) FILTER (id IN (FROM taken_down)), 0 FROM media
    UNION ALL
    SELECT 'planned_events', count(*), count(*) FILTER (category_id IN (FROM retired)), 0 FROM planned_events
    UNION ALL
    SELECT 'category_follows', count(*), count(*) FILTER (category_id IN (FROM retired)), 0
    FROM (SELECT DISTINCT * FROM category_follows)
    UNION ALL
    SELECT 'messages', count(*), count(*) FILTER (media_id IN (FROM taken_down)), 0
    FROM (SELECT DISTINCT * FROM messages)
    UNION ALL
    SELECT 'clips', count(*), count(*) FILTER (media_id IN (FROM taken_down)), 0 FROM clips
)
SELECT table_name, deleted_rows, changed_rows, all_rows - deleted_rows AS remaining_rows FROM counts
