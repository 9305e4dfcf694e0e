SELECT DISTINCT user_id, session_id,
    make_timestamp(v.epoch_s * 1000000) AS browse_timestamp, v.payload AS page,
    make_timestamp(p.epoch_s * 1000000) AS transaction_timestamp, p.payload AS "transaction"
FROM valid_events v JOIN valid_events p USING (user_id, session_id)
WHERE v.feed = 'page_views' AND v.on_time AND p.feed = 'purchases' AND p.on_time
    AND p.epoch_s - v.epoch_s BETWEEN 1 AND 86399
