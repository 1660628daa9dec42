SELECT
    store_type, n AS inventory_rows,
    ((20000 * filled + sign(filled) * n) // (2 * n) * 0.01)::DECIMAL(18, 2) AS fill_rate_pct,
    ((2 * cents + sign(cents) * n) // (2 * n) * 0.01)::DECIMAL(28, 2) AS avg_inventory_value
FROM (
    SELECT store_type, count(*) AS n, sum(1 - stockout_flag)::BIGINT AS filled,
        (100 * sum(closing_stock * unit_cost))::HUGEINT AS cents
    FROM $listed_records GROUP BY ALL
)
