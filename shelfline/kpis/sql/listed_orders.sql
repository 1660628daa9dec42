-- The orders of listed stores and products, with both masters' columns.
SELECT *, strftime(order_date, '%Y-%m') AS month
FROM sales_orders JOIN stores USING (store_id) JOIN products USING (product_id)
