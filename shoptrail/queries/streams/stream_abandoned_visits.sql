WITH paused AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (
        PARTITION BY user_id, session_id ORDER BY epoch_s
    ) AS pause_s
    FROM valid_events
    WHERE on_time
),
numbered AS (
    SELECT *, count(*) FILTER (pause_s > 1800) OVER (
        PARTITION BY user_id, session_id ORDER BY epoch_s
    ) AS visit
    FROM paused
)
SELECT user_id, session_id,
    make_timestamp(min(epoch_s) * 1000000) AS start_time,
    make_timestamp(max(epoch_s) * 1000000) AS end_time,
    first(payload ORDER BY epoch_s DESC, payload) AS last_page,
    count(DISTINCT payload) AS distinct_pages
FROM numbered
GROUP BY user_id, session_id, visit
HAVING bool_and(feed = 'page_views')
