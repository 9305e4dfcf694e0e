SELECT page AS page_num,
    count(DISTINCT user_id) AS visited,
    count(DISTINCT session_id) AS popularity,
    (SELECT count(DISTINCT sess) FROM journeys WHERE end_page = page) AS transactions,
    (SELECT count(*) FROM journeys WHERE end_page = page) AS journeys,
    (SELECT coalesce(sum(steps), 0)::BIGINT FROM journeys WHERE end_page = page) AS journey_steps,
    (SELECT round(avg(round(seconds / 60, 2)), 2) FROM conversions) AS time_spend_minutes
FROM clean_views
GROUP BY page
