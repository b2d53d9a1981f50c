WITH past AS (
    SELECT * FROM planned_events WHERE begin_at < end_at AND end_at <= TIMESTAMP '2024-06-01'
), pieces AS (
    SELECT e.id, greatest(e.begin_at, m.begin_at) AS opens, least(e.end_at, coalesce(m.end_at, e.end_at)) AS closes
    FROM past e
    JOIN media m ON m.streamer_id = e.streamer_id AND m.begin_at IS NOT NULL
    WHERE opens < closes
), gains AS (
    SELECT id, date_diff('second', greatest(opens, max(closes) OVER earlier), closes) AS gain
    FROM pieces
    WINDOW earlier AS (PARTITION BY id ORDER BY opens, closes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id AS event_id, streamer_id, date_diff('second', begin_at, end_at) AS planned_seconds,
       count(gain) AS broadcasts, sum(greatest(gain, 0))::BIGINT AS covered_seconds
FROM past
LEFT JOIN gains USING (id)
GROUP BY ALL
