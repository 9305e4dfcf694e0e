SELECT user_id, session_id, purchases, f.page AS first_page, l.page AS last_page,
    round(f.seconds / 60, 2) AS date_diff_min,
    round(l.seconds / 60, 2) AS date_diff_last_page,
    CASE
        WHEN f.page IS NULL THEN 'no_views'
        WHEN date_diff_min <= 0 THEN 'not_after_first_view'
        WHEN date_diff_min >= 1440 THEN 'over_a_day'
        WHEN date_diff_last_page <= 0 THEN 'viewed_after_purchase'
        ELSE 'complete'
    END AS status
FROM (SELECT user_id, session_id, count(*) AS purchases FROM clean_purchases GROUP BY ALL)
LEFT JOIN first_touches f USING (user_id, session_id)
LEFT JOIN last_touches l USING (user_id, session_id)
