SELECT page AS page_num, count(DISTINCT session_id) AS popularity FROM clean_views GROUP BY page
