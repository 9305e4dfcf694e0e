SELECT round(avg(round(seconds / 60, 2)), 2) AS time_spend_minutes FROM conversions
