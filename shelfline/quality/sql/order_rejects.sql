SELECT
    order_id, order_date, week_start, store_id, product_id, quantity, catalog_unit_price,
    transaction_unit_price, revenue, synthetic_flag, reason, copies
FROM $screened_orders
WHERE reason IS NOT NULL
