WITH searches AS (
    SELECT DISTINCT seq, ts, user_id, lower(text) AS word FROM call_log WHERE op = 'search_media' AND text IS NOT NULL
), outcomes AS (
    SELECT word, s.user_id,
           CASE WHEN w.media_id IS NOT NULL AND date_diff('second', s.ts, w.ts) BETWEEN 0 AND 300
               THEN date_diff('second', s.ts, w.ts) END AS wait
    FROM searches s
    LEFT JOIN (SELECT * FROM call_log WHERE op = 'watch') w ON w.user_id = s.user_id AND w.seq > s.seq
    QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY w.seq) = 1
)
SELECT word, count(*) AS searches, count(DISTINCT user_id) AS searchers, count(wait) AS converted,
       avg(wait) AS mean_wait_seconds
FROM outcomes
GROUP BY word
