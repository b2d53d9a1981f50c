WITH weeks AS (
    SELECT DISTINCT sender_id, date_trunc('week', sent_at)::DATE AS monday FROM messages WHERE sent_at IS NOT NULL
), cohorts AS (
    SELECT sender_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks
    GROUP BY sender_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks
JOIN cohorts USING (sender_id)
GROUP BY cohort_week, monday, cohort_size
