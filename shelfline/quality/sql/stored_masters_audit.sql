WITH examined AS (
    SELECT 'stores' AS source_table, [
        if(coalesce(trim(store_id, $white_space), '') = '', 'blank_key', NULL),
        if(store_id || store_name || region || store_type IS NULL, 'missing_attribute', NULL)
    ] AS faults
    FROM stores
    UNION ALL
    SELECT 'products', [
        if(coalesce(trim(product_id, $white_space), '') = '', 'blank_key', NULL),
        if(product_id || product_name || category || unit_cost || unit_price || supplier_id IS NULL,
            'missing_attribute', NULL),
        if(unit_cost < 0, 'bad_cost', NULL),
        if(unit_price <= 0, 'bad_price', NULL),
        if(supplier_id IN (SELECT supplier_id FROM suppliers), NULL, 'unknown_supplier')
    ]
    FROM products
    UNION ALL
    SELECT 'suppliers', [
        if(coalesce(trim(supplier_id, $white_space), '') = '', 'blank_key', NULL),
        if(supplier_id || supplier_name || category || avg_lead_time_days || reliability_score
            IS NULL, 'missing_attribute', NULL),
        if(avg_lead_time_days < 0, 'bad_lead_time', NULL),
        if(reliability_score < 0 OR reliability_score > 1, 'bad_reliability', NULL)
    ]
    FROM suppliers
), rules AS (
    SELECT source_table, unnest(['blank_key', 'missing_attribute'] || own) AS rule
    FROM (VALUES
        ('stores', []),
        ('products', ['bad_cost', 'bad_price', 'unknown_supplier']),
        ('suppliers', ['bad_lead_time', 'bad_reliability'])
    ) AS masters(source_table, own)
)
SELECT source_table, rule, count(faults) AS rows_checked,
    count(*) FILTER (list_contains(faults, rule)) AS violations
FROM rules LEFT JOIN examined USING (source_table)
GROUP BY ALL
