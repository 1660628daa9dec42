SELECT
    row_number() OVER (ORDER BY total_lost_sales_value DESC, product_name, category)::INT
        AS list_position,
    *
FROM (
    SELECT product_name, i.category, sum(lost_sales_units)::BIGINT AS total_lost_units,
        sum(lost_sales_units * unit_price)::DECIMAL(28, 2) AS total_lost_sales_value
    FROM inventory AS i JOIN products USING (product_id) GROUP BY ALL
)
QUALIFY list_position <= 10
