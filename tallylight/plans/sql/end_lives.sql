WITH endings AS (
    SELECT media_id, ts, publish, (SELECT count(*) FROM accounts WHERE watching_id = media_id) AS watchers
    FROM call_log
    WHERE op = 'end_live' AND publish IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY seq DESC) = 1
)
SELECT id, coalesce(ts, end_at) AS end_at, coalesce(publish, published) AS published,
       coalesce(watchers, 0) AS evicted, coalesce(viewers, 0) - coalesce(watchers, 0) AS viewers
FROM media
LEFT JOIN endings ON media_id = id
