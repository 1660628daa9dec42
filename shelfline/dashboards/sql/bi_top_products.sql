SELECT
    month, region,
    row_number() OVER (PARTITION BY month, region ORDER BY sum(revenue) DESC, product_name)::INT
        AS list_position,
    product_name, sum(revenue)::DECIMAL(28, 2) AS revenue, sum(quantity)::BIGINT AS units_sold
FROM $listed_orders
GROUP BY product_name, CUBE (month, region)
QUALIFY list_position <= 10
