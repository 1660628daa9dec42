-- The clean orders that have a clean ledger row.
SELECT * FROM $orders_clean AS o SEMI JOIN $ledger_clean AS l USING (store_id, product_id, week_start)
