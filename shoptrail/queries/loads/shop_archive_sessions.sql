WITH session_tiers AS (
    SELECT user_id, session_id,
        if(max(epoch_s) < epoch(DATE '2025-04-01'), 'archive', 'live') AS tier
    FROM judged_events WHERE reason IS NULL GROUP BY ALL
),
tiered AS (
    SELECT *, epoch(coalesce(browse_timestamp, transaction_timestamp))::BIGINT AS time
    FROM target_rows JOIN session_tiers USING (user_id, session_id)
)
SELECT table_name, tier, count(time) AS row_count,
    count(DISTINCT (user_id, session_id)) FILTER (time IS NOT NULL) AS sessions,
    min(time) AS first_epoch_s, max(time) AS last_epoch_s
FROM (SELECT table_name, unnest(['live', 'archive']) AS tier FROM target_names)
LEFT JOIN tiered USING (table_name, tier)
GROUP BY ALL
