WITH RECURSIVE seen AS (
    SELECT DISTINCT user_id, session_id, page, purchase_s IS NOT NULL AS buys
    FROM clean_views LEFT JOIN clean_purchases USING (user_id, session_id)
),
visits AS (SELECT DISTINCT user_id, session_id, buys FROM seen),
common AS (
    SELECT * FROM seen
    QUALIFY 100 * count(*) OVER (PARTITION BY page) >= (SELECT count(*) FROM visits)
),
sets AS (
    SELECT user_id, session_id, buys, [page] AS pages FROM common
    UNION ALL
    SELECT user_id, session_id, buys, list_append(pages, page)
    FROM sets JOIN common USING (user_id, session_id, buys)
    WHERE page > pages[-1]
)
SELECT array_to_string(pages, '|') AS page_set,
    len(pages)::INT AS set_size,
    count(*) AS sessions,
    count(*) FILTER (buys) AS buying_sessions,
    buying_sessions / sessions AS confidence,
    confidence / (SELECT nullif(avg(buys::INT), 0) FROM visits) AS lift
FROM sets
GROUP BY pages
HAVING 100 * sessions >= (SELECT count(*) FROM visits)
