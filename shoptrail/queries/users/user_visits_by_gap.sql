WITH paused AS (
    SELECT *, view_s - lag(view_s) OVER (PARTITION BY user_id ORDER BY view_s) AS pause_s
    FROM clean_views
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause_s > 1800) OVER (
        PARTITION BY user_id ORDER BY view_s
    ) AS visit_no
    FROM paused
)
SELECT user_id, visit_no::INT AS visit_no,
    min(browse_timestamp) AS start_time, max(browse_timestamp) AS end_time,
    count(*) AS views, count(DISTINCT session_id) AS session_ids
FROM numbered
GROUP BY ALL
