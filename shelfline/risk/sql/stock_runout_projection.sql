WITH RECURSIVE observed AS (
    SELECT store_id, product_id, week_start, closing_stock::DOUBLE AS stock,
        list(earlier_units::DOUBLE ORDER BY weeks_ago DESC) AS recent
    FROM $earlier_demand
    WHERE weeks_ago < 4 AND week_start = (SELECT max(week_start) FROM inventory)
    GROUP BY ALL HAVING count(*) = 4
), rolled AS (
    SELECT *, 0 AS weeks_ahead FROM observed
    UNION ALL
    SELECT store_id, product_id, week_start + 7, stock - list_avg(recent),
        list_append(recent[2:], list_avg(recent)), weeks_ahead + 1
    FROM rolled WHERE weeks_ahead < 8
)
SELECT
    store_id, product_id, weeks_ahead, week_start AS forecast_date, recent[4] AS forecast_demand,
    stock AS projected_stock, stock <= 0 AS is_depleted
FROM rolled
WHERE weeks_ahead > 0
