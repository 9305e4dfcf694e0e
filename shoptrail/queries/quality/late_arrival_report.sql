SELECT feed, make_timestamp(received_s * 1000000)::DATE AS received_date,
    count(*) AS row_count,
    count(*) FILTER (delay IS NULL) AS no_time,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
    count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day,
    count(*) FILTER (delay > 86400) AS over_a_day,
    list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_delay_s,
    max(delay) AS max_delay_s
FROM (SELECT *, received_s - epoch_s AS delay FROM raw_events)
GROUP BY feed, received_date
