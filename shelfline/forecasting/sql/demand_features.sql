SELECT
    week_start AS date, store_id, product_id, units_sold,
    avg(earlier_units) FILTER (weeks_ago = 1) AS lag_1,
    avg(earlier_units) FILTER (weeks_ago = 7) AS lag_7,
    CASE WHEN count(*) FILTER (weeks_ago BETWEEN 1 AND 7) = 7
        THEN avg(earlier_units) FILTER (weeks_ago BETWEEN 1 AND 7) END AS rolling_mean_7,
    CASE WHEN count(*) FILTER (weeks_ago > 0) = 30
        THEN avg(earlier_units) FILTER (weeks_ago > 0) END AS rolling_mean_30,
    month(week_start)::INT AS month, weekofyear(week_start)::INT AS week_of_year
FROM $earlier_demand
GROUP BY week_start, store_id, product_id, units_sold
