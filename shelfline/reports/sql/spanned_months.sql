-- The months that lie wholly between the first and the last day of the inventory's weeks.
SELECT strftime(day, '%Y-%m') AS month
FROM (
    SELECT unnest(generate_series(min(week_start), max(week_start) + 6, INTERVAL 1 DAY)) AS day
    FROM inventory
)
GROUP BY ALL
HAVING count(*) = dayofmonth(last_day(min(day)))
