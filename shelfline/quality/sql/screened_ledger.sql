-- Each distinct ledger row with the reason for refusing it, if any.
SELECT
    l.*,
    p.category AS master_category,
    CASE
        WHEN count(*) OVER (PARTITION BY l.store_id, l.product_id, l.week_start) > 1
            THEN 'key_conflict'
        WHEN week IS NULL THEN 'bad_date'
        WHEN isodow(week) <> 1 THEN 'not_monday'
        WHEN len([n FOR n IN [
            n_opening_stock, if(units_received IS NULL, 0, n_units_received), n_spoilage_units,
            n_units_sold, n_closing_stock, n_stockout_flag, n_lost_sales_units, n_reorder_point,
            n_safety_stock
        ] IF n >= 0 AND n = floor(n)]) < 9 THEN 'bad_number'
        WHEN n_stockout_flag > 1 THEN 'bad_flag'
        WHEN s.store_id IS NULL THEN 'unknown_store'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN v.supplier_id IS NULL THEN 'unknown_supplier'
        WHEN l.supplier_id <> p.supplier_id THEN 'supplier_mismatch'
        WHEN lower(trim(l.category, $white_space))
            IS DISTINCT FROM lower(trim(p.category, $white_space)) THEN 'category_mismatch'
    END AS reason
FROM $parsed_ledger AS l
LEFT JOIN stores AS s ON s.store_id = l.store_id
LEFT JOIN products AS p ON p.product_id = l.product_id
LEFT JOIN suppliers AS v ON v.supplier_id = l.supplier_id
