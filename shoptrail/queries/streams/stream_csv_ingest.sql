SELECT file_name,
    count(*) AS records,
    count(user_id || session_id || epoch_s || payload) AS complete_records,
    min(epoch_s) AS first_epoch_s,
    max(epoch_s) AS last_epoch_s
FROM csv_records
WHERE feed = 'views'
GROUP BY file_name
