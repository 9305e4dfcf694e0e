SELECT page AS page_num, count(DISTINCT user_id) AS visited FROM clean_views GROUP BY page
