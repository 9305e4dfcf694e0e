SELECT payload AS page,
    count(*) AS row_count,
    try_cast(regexp_extract(payload, '[0-9]+') AS INT) AS page_number,
    good_payload AS accepted
FROM raw_events
WHERE feed = 'page_views' AND payload IS NOT NULL
GROUP BY ALL
