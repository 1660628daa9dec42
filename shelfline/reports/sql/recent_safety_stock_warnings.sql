SELECT
    row_number() OVER (ORDER BY week_start DESC, store_id, product_id)::INT AS list_position,
    store_id, product_id, week_start, closing_stock, safety_stock
FROM inventory
WHERE closing_stock < safety_stock AND stockout_flag = 0
QUALIFY list_position <= 20
