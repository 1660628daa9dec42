WITH records AS (
    SELECT
        'inventory' AS source_table, count(*) AS rows_checked,
        count(*) - count(s.store_id) AS unknown_store,
        count(*) - count(p.product_id) AS unknown_product,
        count(*) - count(v.supplier_id) AS unknown_supplier,
        count(*) FILTER (isodow(week_start) <> 1) AS not_monday,
        count(*) FILTER (i.supplier_id <> p.supplier_id) AS supplier_mismatch,
        count(*) FILTER (i.category <> p.category) AS category_mismatch,
        count(*) FILTER (0 > least(
            opening_stock, units_received_raw, units_received_clean, spoilage_units, units_sold,
            closing_stock, lost_sales_units, reorder_point, safety_stock
        )) AS negative_count,
        count(*) FILTER (stockout_flag NOT IN (0, 1)) AS bad_flag,
        count(*) - count(*) FILTER (CASE units_received_missing_flag
            WHEN 1 THEN coalesce(units_received_raw, units_received_clean) IS NULL
            WHEN 0 THEN units_received_raw = units_received_clean
        END) AS receipt_inconsistent
    FROM inventory AS i
    LEFT JOIN stores AS s ON s.store_id = i.store_id
    LEFT JOIN products AS p ON p.product_id = i.product_id
    LEFT JOIN suppliers AS v ON v.supplier_id = i.supplier_id
), sold AS (
    SELECT
        'sales_orders' AS source_table, count(*) AS rows_checked,
        count(*) - count(store_name) AS unknown_store,
        count(*) - count(product_name) AS unknown_product,
        count(*) - count(units_sold) AS no_record,
        count(*) FILTER (isodow(week_start) <> 1) AS not_monday,
        count(*) FILTER (least(quantity, catalog_unit_price, transaction_unit_price, revenue) <= 0)
            AS not_positive,
        count(*) FILTER (synthetic_flag <> 1) AS bad_flag,
        count(*) FILTER (order_date - week_start NOT BETWEEN 0 AND 6) AS outside_week,
        count(*) FILTER (catalog_unit_price <> unit_price) AS catalog_mismatch,
        count(*) FILTER (transaction_unit_price > catalog_unit_price
            OR transaction_unit_price < 0.95 * catalog_unit_price - 0.01) AS discount_range,
        count(*) FILTER (revenue <> quantity * transaction_unit_price) AS revenue_mismatch
    FROM sales_orders
    LEFT JOIN inventory USING (store_id, product_id, week_start)
    LEFT JOIN stores USING (store_id)
    LEFT JOIN products USING (product_id)
)
SELECT source_table, rule, rows_checked, violations
FROM (FROM records UNION ALL BY NAME FROM sold)
UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (source_table, rows_checked))))
