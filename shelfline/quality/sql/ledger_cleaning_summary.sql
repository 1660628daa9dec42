SELECT
    coalesce(sum(copies), 0)::BIGINT AS raw_rows,
    coalesce(sum(copies) - count(*), 0)::BIGINT AS raw_duplicate_rows,
    coalesce(sum(copies) FILTER (units_received IS NULL), 0)::BIGINT AS raw_units_received_missing,
    count(DISTINCT l.category) AS raw_category_count,
    count(*) - count(s.store_id) AS unmatched_store_id,
    count(*) - count(p.product_id) AS unmatched_product_id,
    count(*) - count(v.supplier_id) AS unmatched_supplier_id,
    count(*) - count(*) FILTER (l.supplier_id = p.supplier_id) AS product_supplier_mismatch,
    count(*) - count(*) FILTER (
        lower(trim(l.category, $white_space)) = lower(trim(p.category, $white_space))
    ) AS product_category_mismatch,
    count(*) - count(reason) AS clean_rows,
    count(*) FILTER (reason IS NULL AND units_received IS NULL) AS clean_units_received_missing,
    count(DISTINCT p.category) FILTER (reason IS NULL) AS canonical_category_count,
    count(reason) AS rejected_rows
FROM $screened_ledger AS l
LEFT JOIN stores AS s ON s.store_id = l.store_id
LEFT JOIN products AS p ON p.product_id = l.product_id
LEFT JOIN suppliers AS v ON v.supplier_id = l.supplier_id
