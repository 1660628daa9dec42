SELECT
    store_id, product_id, week_start,
    CASE
        WHEN units_sold IS NULL THEN 'no_record'
        WHEN order_count = 0 THEN 'no_orders'
        ELSE 'units_differ'
    END AS problem,
    units_sold, order_count, ordered_units, ordered_units - coalesce(units_sold, 0) AS difference
FROM $weekly_balances
WHERE units_sold IS DISTINCT FROM ordered_units
