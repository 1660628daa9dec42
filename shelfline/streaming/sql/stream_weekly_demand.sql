SELECT
    week_start, store_id, product_id, count(*) AS order_count, sum(quantity)::BIGINT AS units_sold,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM $orders_clean
GROUP BY ALL
