SELECT page AS page_num,
    count(DISTINCT user_id) AS visited,
    count(DISTINCT session_id) AS popularity,
    (SELECT count(DISTINCT sess) FROM journeys WHERE end_page = page) AS transactions
FROM clean_views
GROUP BY page
