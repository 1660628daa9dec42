WITH fresh AS $ledger_clean, sides AS (
    SELECT 'stored' AS side, * FROM inventory SEMI JOIN fresh USING (store_id, week_start)
    UNION ALL BY NAME
    SELECT 'fresh' AS side, * FROM fresh SEMI JOIN inventory USING (store_id, week_start)
), changed AS (
    SELECT store_id, product_id, week_start::DATE AS week_start, name
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (side, store_id, product_id, week_start))))
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1
)
SELECT
    store_id, product_id, week_start,
    if(count(DISTINCT side) = 2, 'changed', 'only_' || min(side)) AS difference,
    string_agg(DISTINCT name, ',' ORDER BY name) AS changed_columns,
    max(closing_stock) FILTER (side = 'stored') AS stored_closing_stock,
    max(closing_stock) FILTER (side = 'fresh') AS fresh_closing_stock
FROM sides LEFT JOIN changed USING (store_id, product_id, week_start)
GROUP BY ALL
HAVING count(DISTINCT side) = 1 OR count(name) > 0
