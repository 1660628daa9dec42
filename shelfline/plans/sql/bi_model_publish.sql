WITH facts AS (
    SELECT 'FactSales' AS fact, store_id, product_id, order_date AS day FROM $bi_sales_export
    UNION ALL SELECT 'FactInventory', store_id, product_id, week_start FROM inventory
    UNION ALL SELECT 'FactForecastEvaluation', store_id, product_id, date FROM $split_examples
    WHERE side = 'test'
    UNION ALL SELECT 'FactAlerts', store_id, product_id, forecast_date FROM $alert_inputs
), referrers(one_side, many_side, id) AS (
    SELECT 'DimStore', fact, store_id FROM facts
    UNION ALL SELECT 'DimProduct', fact, product_id FROM facts
    UNION ALL SELECT 'DimDate', fact, day::VARCHAR FROM facts
    UNION ALL SELECT 'DimSupplier', 'DimProduct', supplier_id FROM products
), members(dimension, member) AS (
    SELECT 'DimStore', store_id FROM stores
    UNION ALL SELECT 'DimProduct', product_id FROM products
    UNION ALL SELECT 'DimSupplier', supplier_id FROM suppliers
    UNION ALL SELECT 'DimDate', calendar_date::VARCHAR FROM $bi_date_dimension
), links(one_side, many_side) AS (
    SELECT name, unnest(['FactSales', 'FactInventory', 'FactForecastEvaluation', 'FactAlerts'])
    FROM (VALUES ('DimStore'), ('DimProduct'), ('DimDate')) AS shared(name)
    UNION ALL SELECT 'DimSupplier', 'DimProduct'
)
SELECT
    one_side, many_side, (SELECT count(*) FROM members WHERE dimension = one_side) AS one_side_rows,
    count(id) AS many_side_rows, count(id) - count(member) AS orphan_rows,
    count(DISTINCT member) AS used_keys
FROM links
LEFT JOIN referrers USING (one_side, many_side)
LEFT JOIN members ON dimension = one_side AND member = id
GROUP BY one_side, many_side
