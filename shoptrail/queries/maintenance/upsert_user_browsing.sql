SELECT *, 'kept' AS outcome
FROM stored_rows ANTI JOIN clean_views USING (user_id, session_id, browse_timestamp)
UNION ALL
SELECT * EXCLUDE (view_s), 'replaced'
FROM clean_views SEMI JOIN stored_rows USING (user_id, session_id, browse_timestamp)
UNION ALL
SELECT * EXCLUDE (view_s), 'inserted'
FROM clean_views ANTI JOIN stored_rows USING (user_id, session_id, browse_timestamp)
