WITH s AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN COLUMNS(*) END AS "\0"
    FROM stores_raw
), v AS (
    SELECT
        CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN COLUMNS(*) END AS "\0",
        try_cast(regexp_extract(
            trim(COLUMNS('avg_lead_time_days|reliability_score'), $white_space),
            '\A-?[0-9]{1,9}(\.[0-9]{1,6})?\z'
        ) AS DECIMAL(15, 6)) AS "n_\0"
    FROM suppliers_raw
), delivered AS (
    SELECT 'stores_raw' AS source_table, store_id AS id,
        [if(store_name || region || store_type IS NULL, 'missing_attribute', NULL)] AS faults
    FROM s
    UNION ALL
    SELECT 'products_raw', product_id, [
        if(product_name || category IS NULL, 'missing_attribute', NULL),
        if(n_unit_cost >= 0 AND n_unit_cost = round(n_unit_cost, 2), NULL, 'bad_cost'),
        if(n_unit_price > 0 AND n_unit_price = round(n_unit_price, 2), NULL, 'bad_price'),
        if(supplier_id IN (SELECT supplier_id FROM v), NULL, 'unknown_supplier')
    ]
    FROM $parsed_products
    UNION ALL
    SELECT 'suppliers_raw', supplier_id, [
        if(supplier_name || category IS NULL, 'missing_attribute', NULL),
        if(n_avg_lead_time_days = abs(floor(n_avg_lead_time_days)), NULL, 'bad_lead_time'),
        if(n_reliability_score BETWEEN 0 AND 1, NULL, 'bad_reliability')
    ]
    FROM v
), keyed AS (
    SELECT source_table, list_append(faults, CASE
        WHEN coalesce(trim(id, $white_space), '') = '' THEN 'missing_key'
        WHEN count(*) OVER (PARTITION BY source_table, id) > 1 THEN 'duplicate_key'
    END) AS faults
    FROM delivered
), rules AS (
    SELECT source_table, unnest(['missing_key', 'duplicate_key', 'missing_attribute'] || own) AS rule
    FROM (VALUES
        ('stores_raw', []),
        ('products_raw', ['bad_cost', 'bad_price', 'unknown_supplier']),
        ('suppliers_raw', ['bad_lead_time', 'bad_reliability'])
    ) AS files(source_table, own)
)
SELECT source_table, rule, count(faults) AS rows_checked,
    count(*) FILTER (list_contains(faults, rule)) AS violations
FROM rules LEFT JOIN keyed USING (source_table)
GROUP BY ALL
