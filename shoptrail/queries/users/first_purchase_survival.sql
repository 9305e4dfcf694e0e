WITH observed AS (SELECT epoch(DATE '2025-06-02')::BIGINT AS end_s),
starts AS (
    SELECT user_id, end_s, min(view_s) AS first_s FROM clean_views, observed
    WHERE view_s < end_s GROUP BY ALL
),
followed AS (
    SELECT (coalesce(min(purchase_s), end_s) - first_s) // 3600 AS hours,
        min(purchase_s) AS bought_s
    FROM starts s LEFT JOIN clean_purchases p
        ON p.user_id = s.user_id AND purchase_s > first_s AND purchase_s < end_s
    GROUP BY s.user_id, first_s, end_s
),
durations AS (
    SELECT hours, (sum(count(*)) OVER (ORDER BY hours DESC))::BIGINT AS at_risk,
        count(bought_s) AS buyers, count(*) - count(bought_s) AS censored
    FROM followed GROUP BY hours
)
SELECT *, 1 - product(1 - buyers / at_risk) OVER (ORDER BY hours) AS bought_share FROM durations
