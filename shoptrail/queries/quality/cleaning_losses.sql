SELECT feed,
    count(complete) AS raw_rows,
    count(*) FILTER (reason = 'null_field') AS null_field,
    count(*) FILTER (reason = 'duplicate') AS duplicate,
    count(*) FILTER (reason = 'bad_payload') AS bad_payload,
    count(*) FILTER (reason = 'bad_user') AS bad_user,
    count(*) FILTER (reason = 'bad_session') AS bad_session,
    count(complete) - count(reason) AS clean_rows
FROM (VALUES ('page_views'), ('purchases')) feeds (feed) LEFT JOIN judged_events USING (feed)
GROUP BY feed
