WITH receipts AS (
    SELECT
        r.supplier_id, strftime(r.week_start, '%Y-%m') AS month, r.units_received_clean AS known,
        CASE WHEN known IS NULL AND r.opening_stock >= e.closing_stock
            THEN r.opening_stock - e.closing_stock END AS implied
    FROM inventory AS r
    LEFT JOIN inventory AS e
        ON e.store_id = r.store_id AND e.product_id = r.product_id AND e.week_start = r.week_start - 7
)
SELECT
    supplier_id, month, supplier_name, count(*) AS records,
    coalesce(sum(known), 0)::BIGINT AS reported_units,
    count(*) FILTER (known > 0) AS reported_deliveries,
    count(*) - count(known) AS missing_receipts,
    coalesce(sum(implied), 0)::BIGINT AS implied_units,
    count(*) FILTER (implied > 0) AS implied_deliveries,
    count(*) - count(known) - count(implied) AS unresolved_receipts
FROM receipts LEFT JOIN suppliers USING (supplier_id)
GROUP BY ALL
