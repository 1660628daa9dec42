SELECT
    month, store_id, store_name, region, store_type, product_id, product_name, category,
    supplier_id, sum(revenue)::DECIMAL(28, 2) AS revenue, count(*) AS orders,
    sum(quantity)::BIGINT AS units_sold
FROM $listed_orders
GROUP BY ALL
