SELECT coalesce(start_page, 'ALL') AS start_page,
    coalesce(end_page, 'ALL') AS end_page,
    coalesce("transaction", 'ALL') AS "transaction",
    count(*) AS journeys,
    count(DISTINCT j.user_id) AS users,
    avg(diff_time_min) AS avg_minutes
FROM journeys j JOIN endings e ON e.user_id = j.user_id AND e.session_id = j.sess
GROUP BY CUBE (j.start_page, j.end_page, e."transaction")
HAVING count(*) > 0
