WITH cells AS (
    SELECT 'ledger_raw' AS source_table, * FROM ledger_raw
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'orders_raw', * FROM orders_raw
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stores_raw', * FROM stores_raw
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products_raw', * FROM products_raw
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'suppliers_raw', * FROM suppliers_raw
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), present AS (
    SELECT *, 1 AS seen, CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN cell END AS text
    FROM cells
)
SELECT
    source_table, column_name, count(seen) AS row_count, count(seen) - count(text) AS missing_cells,
    count(DISTINCT text) AS distinct_values, coalesce(sum(length(text)), 0)::BIGINT AS total_length
FROM (
    SELECT table_name AS source_table, column_name FROM information_schema.columns
    WHERE suffix(table_name, '_raw')
)
LEFT JOIN present USING (source_table, column_name)
GROUP BY ALL
