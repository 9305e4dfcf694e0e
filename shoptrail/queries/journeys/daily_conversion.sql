WITH days AS (
    SELECT v.browse_timestamp::DATE AS session_date,
        count(*) AS sessions,
        count(DISTINCT user_id) AS users,
        count(seconds) AS converted,
        avg(seconds / 60) AS avg_minutes
    FROM ordered_views v LEFT JOIN conversions USING (user_id, session_id)
    WHERE position = 1
    GROUP BY ALL
)
SELECT session_date, sessions, users, converted,
    converted / sessions AS conversion_rate,
    sum(converted) OVER week / sum(sessions) OVER week AS conversion_rate_7d,
    avg_minutes
FROM days
WINDOW week AS (ORDER BY session_date RANGE INTERVAL 6 DAYS PRECEDING)
