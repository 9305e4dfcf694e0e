WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', browse_timestamp)::DATE AS monday FROM clean_views
),
cohorts AS (
    SELECT user_id, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_users
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since,
    count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, monday, cohort_users
