WITH marked AS (
    SELECT *, bool_or(is_new) OVER (PARTITION BY view_date) AS replaced
    FROM (
        SELECT browse_timestamp::DATE AS view_date, user_id, false AS is_new FROM stored_rows
        UNION ALL
        SELECT browse_timestamp::DATE, user_id, true FROM clean_views
    )
)
SELECT view_date, replaced,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new = replaced) AS rows_after,
    count(DISTINCT user_id) FILTER (is_new = replaced) AS users_after
FROM marked
GROUP BY ALL
