WITH daily AS (
    SELECT page, browse_timestamp::DATE AS view_date, count(*) AS views
    FROM clean_views
    GROUP BY ALL
),
series AS (
    SELECT page, view_date, coalesce(views, 0) AS views
    FROM (SELECT page, unnest((SELECT list(DISTINCT view_date) FROM daily)) AS view_date
        FROM (SELECT DISTINCT page FROM daily))
    LEFT JOIN daily USING (page, view_date)
),
history AS (
    SELECT s.page, s.view_date, s.views, coalesce(d.views, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 15))::INT AS days_back FROM series) s
    LEFT JOIN daily d ON d.page = s.page AND d.view_date = s.view_date - days_back
)
SELECT page, view_date, views,
    avg(earlier) AS baseline,
    (views - avg(earlier)) / nullif(stddev_pop(earlier), 0) AS z_score,
    coalesce(round(abs(z_score), 9) > 3, false) AS anomaly
FROM history
GROUP BY page, view_date, views
