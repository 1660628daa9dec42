SELECT
    row_number() OVER (ORDER BY count(*) DESC, product_name, i.category)::INT AS list_position,
    product_name, i.category, count(*) AS weeks_below_reorder_point
FROM inventory AS i JOIN products USING (product_id)
WHERE closing_stock < reorder_point
GROUP BY product_name, i.category
QUALIFY list_position <= 10
