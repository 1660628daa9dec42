WITH exported AS $bi_sales_export, counted AS $listed_orders, snapshot AS $latest_inventory_snapshot,
tested AS (
    FROM $split_examples WHERE side = 'test'
), tied AS (
    SELECT store_id, product_id, week_start, units_sold
    FROM inventory LEFT JOIN exported USING (store_id, product_id, week_start)
    GROUP BY ALL HAVING units_sold = coalesce(sum(quantity), 0)
), figures(check_name, found, wanted) AS (
    SELECT 'revenue_cents', (SELECT 100 * sum(revenue) FROM exported), 100 * sum(revenue) FROM counted
    UNION ALL SELECT 'orders', (SELECT count(*) FROM exported), count(*) FROM counted
    UNION ALL SELECT 'units', (SELECT sum(quantity) FROM exported), sum(quantity) FROM counted
    UNION ALL SELECT 'inventory_units', (SELECT sum(quantity) FROM exported), sum(units_sold)
    FROM inventory
    UNION ALL SELECT 'weekly_units', (SELECT count(*) FROM tied), count(*) FROM inventory
    UNION ALL SELECT 'snapshot_week',
        count(*) FILTER (week_start = (SELECT max(week_start) FROM inventory)), count(*)
    FROM snapshot
    UNION ALL SELECT 'snapshot_fields', count(opening_stock), count(*)
    FROM snapshot LEFT JOIN inventory USING (store_id, product_id, week_start, category, supplier_id)
    UNION ALL SELECT 'forecast_actuals', count(*), count(*) FROM tested
    UNION ALL SELECT 'alert_pairs', (SELECT count(*) FROM $alert_inputs), count(*) FROM snapshot
)
SELECT
    check_name, coalesce(found, 0)::BIGINT AS actual, coalesce(wanted, 0)::BIGINT AS expected,
    actual = expected AS passed
FROM figures
