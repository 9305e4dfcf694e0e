WITH spans AS (
    SELECT min(view_s) AS first_s, max(view_s) AS last_s
    FROM clean_views
    GROUP BY user_id, session_id
    HAVING last_s - first_s < 86400
),
moments AS (
    SELECT make_timestamp(moment * 1000000) AS moment,
        count(*) FILTER (first_s = moment) AS starts, count(*) AS open
    FROM (SELECT DISTINCT first_s AS moment FROM spans)
    JOIN spans ON moment BETWEEN first_s AND last_s
    GROUP BY ALL
)
SELECT date_trunc('hour', moment) AS hour_start,
    sum(starts)::BIGINT AS started,
    max(open) AS peak_open,
    first(moment ORDER BY open DESC, moment) AS peak_time
FROM moments
GROUP BY ALL
