SELECT *, concat_ws(',',
    if(user_id IS NULL, 'user_id', NULL),
    if(session_id IS NULL, 'session_id', NULL),
    if(browse_timestamp IS NULL, 'browse_timestamp', NULL),
    if(page IS NULL, 'page', NULL)
) AS null_columns
FROM stored_rows
WHERE null_columns <> ''
