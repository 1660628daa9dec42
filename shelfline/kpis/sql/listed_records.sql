-- The records of listed stores and products, with the master's category and supplier.
SELECT
    * EXCLUDE (i.category, i.supplier_id), strftime(week_start, '%Y-%m') AS month,
    week_start = max(week_start) OVER (PARTITION BY store_id, product_id) AS is_latest
FROM inventory AS i JOIN stores USING (store_id) JOIN products USING (product_id)
