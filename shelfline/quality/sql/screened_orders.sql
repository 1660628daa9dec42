-- Each distinct delivered order with the reason for refusing it, if any.
SELECT
    *,
    CASE
        WHEN missing_id THEN 'missing_id'
        WHEN duplicate_id THEN 'duplicate_id'
        WHEN bad_date THEN 'bad_date'
        WHEN bad_quantity THEN 'bad_quantity'
        WHEN bad_amount THEN 'bad_amount'
        WHEN bad_flag THEN 'bad_flag'
        WHEN unknown_store THEN 'unknown_store'
        WHEN unknown_product THEN 'unknown_product'
        WHEN not_monday THEN 'not_monday'
        WHEN outside_week THEN 'outside_week'
        WHEN catalog_mismatch THEN 'catalog_mismatch'
        WHEN discount_range THEN 'discount_range'
        WHEN revenue_mismatch THEN 'revenue_mismatch'
    END AS reason
FROM $examined_orders
