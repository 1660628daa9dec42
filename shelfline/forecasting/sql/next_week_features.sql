-- The coming week's features of the pairs that have all of the last thirty weeks.
SELECT
    week_start + 7 AS forecast_date, store_id, product_id,
    avg(earlier_units) FILTER (weeks_ago = 0) AS lag_1,
    avg(earlier_units) FILTER (weeks_ago = 6) AS lag_7,
    avg(earlier_units) FILTER (weeks_ago < 7) AS rolling_mean_7,
    avg(earlier_units) AS rolling_mean_30,
    month(week_start + 7)::INT AS month, weekofyear(week_start + 7)::INT AS week_of_year
FROM $earlier_demand
WHERE week_start = (SELECT max(week_start) FROM inventory) AND weeks_ago < 30
    AND EXISTS (FROM $split_examples)
GROUP BY week_start, store_id, product_id
HAVING count(*) = 30
