SELECT
    month, region, category, sum(revenue)::DECIMAL(28, 2) AS synthetic_revenue,
    count(*) AS synthetic_orders, sum(quantity)::BIGINT AS units_sold,
    avg(revenue) AS synthetic_aov_proxy, max(order_date) AS last_order_date
FROM $listed_orders
GROUP BY ALL
