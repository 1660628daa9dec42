SELECT
    store_id, product_id, category, week_start, opening_stock, units_received, spoilage_units,
    units_sold, closing_stock, stockout_flag, lost_sales_units, reorder_point, safety_stock,
    supplier_id, reason, copies
FROM $screened_ledger
WHERE reason IS NOT NULL
