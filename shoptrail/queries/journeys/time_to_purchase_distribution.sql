SELECT DISTINCT "transaction", whole_minutes,
    count(*) OVER (PARTITION BY "transaction", whole_minutes) AS sessions,
    cume_dist() OVER (PARTITION BY "transaction" ORDER BY whole_minutes) AS cumulative_share
FROM (SELECT *, (seconds // 60)::INT AS whole_minutes FROM conversions)
