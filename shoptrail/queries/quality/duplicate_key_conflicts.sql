SELECT feed, user_id, session_id, epoch_s,
    count(*) AS row_count,
    count(DISTINCT payload) AS payloads,
    min(payload) AS kept_payload,
    bool_or(good_payload) AND NOT arg_min(good_payload, payload) AS valid_lost
FROM raw_events
WHERE complete
GROUP BY feed, user_id, session_id, epoch_s
HAVING payloads > 1
