WITH inventory AS $ledger_clean, sales_orders AS $loaded_orders, outputs AS (
    SELECT 1 AS stage_no, 'ledger_clean' AS stage, count(*) AS row_count, sum(units_sold) AS units
    FROM inventory
    UNION ALL SELECT 2, 'orders_clean', count(*), sum(quantity) FROM $orders_clean
    UNION ALL SELECT 3, 'warehouse_load', count(*), sum(quantity) FROM sales_orders
    UNION ALL SELECT 4, 'kpi_publish', count(*), sum(closing_stock) FROM $latest_inventory_snapshot
    UNION ALL SELECT 5, 'forecast_holdout', count(*), sum(units_sold) FROM $split_examples
    WHERE side = 'test'
    UNION ALL SELECT 6, 'inventory_alerts', count(*), sum(current_stock) FROM $alert_inputs
    UNION ALL SELECT 7, 'bi_sales_export', count(*), sum(quantity) FROM $bi_sales_export
)
SELECT * REPLACE (coalesce(units, 0)::BIGINT AS units) FROM outputs
