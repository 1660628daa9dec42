SELECT
    store_id, product_id, count(*) AS weeks_scored,
    avg(abs(units_sold - average)) AS mae, sqrt(avg((units_sold - average) ** 2)) AS rmse,
    avg(100 * abs(units_sold - average) / nullif(units_sold, 0)) AS mape_pct,
    avg(abs(units_sold - naive)) AS naive_mae, sqrt(avg((units_sold - naive) ** 2)) AS naive_rmse
FROM (
    SELECT store_id, product_id, week_start, units_sold, avg(earlier_units) AS average,
        arg_min(earlier_units, weeks_ago) AS naive
    FROM $earlier_demand WHERE weeks_ago BETWEEN 1 AND 4 GROUP BY ALL HAVING count(*) = 4
)
GROUP BY ALL
