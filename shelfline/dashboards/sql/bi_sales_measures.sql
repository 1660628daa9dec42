SELECT
    month, region, category, supplier_id, sum(revenue)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
    sum(revenue) / count(DISTINCT order_id) AS average_order_value,
    sum(revenue) / nullif(sum(quantity), 0) AS average_selling_price
FROM $listed_orders
GROUP BY CUBE (month, region, category, supplier_id)
HAVING count(*) > 0
