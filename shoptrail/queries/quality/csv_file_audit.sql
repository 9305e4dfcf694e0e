WITH files AS (
    SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (blank) AS blank_lines
    FROM csv_lines
    GROUP BY ALL
)
SELECT feed, file_name, line_count, blank_lines,
    count(fields) AS records,
    count(*) FILTER (len(fields) < 4) AS short_records,
    count(*) FILTER (len(fields) > 4) AS long_records,
    count(*) FILTER (fields[3] IS NOT NULL AND epoch_s IS NULL) AS bad_times,
    count(user_id || session_id || epoch_s || payload) AS complete_records
FROM files LEFT JOIN csv_records USING (feed, file_name)
GROUP BY ALL
