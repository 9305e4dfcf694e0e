SELECT date_trunc('hour', make_timestamp(epoch_s * 1000000)) AS hour_start,
    payload AS page,
    count(DISTINCT (user_id, session_id, epoch_s)) AS views
FROM valid_events
WHERE feed = 'page_views' AND on_time
GROUP BY ALL
