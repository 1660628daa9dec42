SELECT
    week_start AS date, store_id, product_id, units_sold, ordered_units,
    ordered_units = units_sold AS is_reconciled,
    ordered_units = 0 AND units_sold = 0 AS is_verified_zero
FROM $weekly_balances
WHERE units_sold IS NOT NULL
