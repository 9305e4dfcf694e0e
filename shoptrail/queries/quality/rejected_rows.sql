SELECT feed, user_id, session_id, epoch_s, payload, reason
FROM judged_events
WHERE reason IS NOT NULL
