WITH marked AS (
    SELECT browse_timestamp, 'stored' AS kind FROM stored_rows
    UNION ALL
    SELECT browse_timestamp, 'appended'
    FROM clean_views ANTI JOIN stored_rows USING (user_id, session_id, browse_timestamp)
    UNION ALL
    SELECT browse_timestamp, 'skipped'
    FROM clean_views SEMI JOIN stored_rows USING (user_id, session_id, browse_timestamp)
)
SELECT browse_timestamp::DATE AS view_date,
    count(*) FILTER (kind = 'stored') AS rows_before,
    count(*) FILTER (kind = 'appended') AS appended,
    count(*) FILTER (kind = 'skipped') AS skipped,
    count(*) FILTER (kind <> 'skipped') AS rows_after
FROM marked
GROUP BY ALL
