-- Ledger and orders side by side, per store, product and week that either has.
SELECT
    store_id, product_id, week_start, units_sold,
    count(order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS ordered_units
FROM inventory FULL JOIN sales_orders USING (store_id, product_id, week_start)
GROUP BY ALL
