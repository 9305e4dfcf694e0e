SELECT start_page, end_page,
    count(*) AS journeys, avg(diff_time_min) AS avg_minutes, avg(steps) AS avg_steps
FROM journeys
GROUP BY ALL
