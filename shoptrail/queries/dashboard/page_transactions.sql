SELECT page AS page_num, count(DISTINCT session_id) AS transactions FROM endings GROUP BY page
