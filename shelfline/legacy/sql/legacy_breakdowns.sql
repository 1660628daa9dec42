WITH flat AS $legacy_flat_export,
members AS (
    SELECT 'category' AS dimension, category AS member, * FROM flat
    UNION ALL SELECT 'region', region, * FROM flat
    UNION ALL SELECT 'store_type', store_type, * FROM flat
    UNION ALL SELECT 'supplier_id', supplier_id, * FROM flat
)
SELECT dimension, member, count(*) AS records,
       100 * sum(stockout_flag)::DOUBLE / count(*) AS stockout_rate_pct,
       coalesce(sum(lost_sales_value), 0)::DECIMAL(28, 2) AS lost_sales_value,
       coalesce(sum(spoilage_cost), 0)::DECIMAL(28, 2) AS spoilage_cost
FROM members
WHERE member IS NOT NULL
GROUP BY dimension, member
