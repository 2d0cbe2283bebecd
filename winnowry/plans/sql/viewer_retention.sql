WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', DATE '1970-01-01' + (ts // 86400)::INT)::DATE AS week
    FROM (SELECT user_id, start_ts AS ts FROM {{compact_sessions}} UNION ALL SELECT user_id, ts FROM {{clean_events}})
    WHERE ts > 0 AND ts < 253402300800
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size, count(*) AS n_active,
    count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_size
