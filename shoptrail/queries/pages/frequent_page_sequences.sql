WITH spans AS (
    SELECT user_id, session_id, page, min(view_s) AS first_s, max(view_s) AS last_s
    FROM clean_views
    GROUP BY ALL
),
twos AS (
    SELECT user_id, session_id, [a.page, b.page] AS pages, min(view_s) AS done_s
    FROM spans a JOIN clean_views b USING (user_id, session_id)
    WHERE view_s > first_s
    GROUP BY ALL
),
contained AS (
    SELECT pages FROM twos
    UNION ALL
    SELECT list_append(pages, page)
    FROM twos JOIN spans USING (user_id, session_id)
    WHERE last_s > done_s
),
total AS (SELECT count(DISTINCT (user_id, session_id)) FROM clean_views)
SELECT array_to_string(pages, '>') AS path,
    len(pages)::INT AS path_length,
    count(*) AS sessions,
    sessions / (FROM total) AS support
FROM contained
GROUP BY pages
HAVING 50 * sessions >= (FROM total)
