WITH touches AS (
    SELECT *, count(*) OVER purchase AS touch_count,
        min(view_s) OVER purchase AS first_s, max(view_s) OVER purchase AS last_s
    FROM pairs
    WHERE seconds BETWEEN 1 AND 86399
    WINDOW purchase AS (PARTITION BY user_id, session_id, purchase_s)
)
SELECT page, "transaction",
    count(*) FILTER (view_s = first_s) AS first_touch,
    count(*) FILTER (view_s = last_s) AS last_touch,
    sum(1 / touch_count) AS linear_credit
FROM touches
GROUP BY ALL
