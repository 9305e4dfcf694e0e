SELECT user_id, session_id, count(*) AS steps, avg(dwell_s // 60 % 60) AS avg_gap_minute_field
FROM ordered_views JOIN clean_purchases USING (user_id, session_id)
GROUP BY ALL
