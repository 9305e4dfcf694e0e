SELECT v.user_id, v.session_id, browse_timestamp, page, count(*) AS copies
FROM clean_views v JOIN raw_events USING (user_id, session_id)
WHERE feed = 'page_views' AND complete AND epoch_s = view_s
GROUP BY ALL
