SELECT page, count(*) AS dwells, avg(dwell_s) AS mean_s,
    list(dwell_s ORDER BY dwell_s)[(count(*) + 1) // 2] AS median_s,
    list(dwell_s ORDER BY dwell_s)[(9 * count(*) + 9) // 10] AS p90_s
FROM ordered_views
WHERE dwell_s IS NOT NULL
GROUP BY page
