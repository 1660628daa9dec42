WITH numbers AS (
    SELECT substr(cell, 3) AS column_name, value::DECIMAL(30, 8) AS value
    FROM (SELECT COLUMNS('^n_.*') FROM $parsed_ledger, unnest(range(copies)))
    UNPIVOT (value FOR cell IN (COLUMNS(*)))
), quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS low, quantile_cont(value, 0.75) AS high
    FROM numbers GROUP BY ALL
)
SELECT
    column_name, count(value) AS value_count, min(value)::DOUBLE AS min_value,
    max(value)::DOUBLE AS max_value, max(low)::DOUBLE AS q1, max(high)::DOUBLE AS q3,
    count(*) FILTER (value NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low))
        AS outlier_count
FROM unnest([
    'opening_stock', 'units_received', 'spoilage_units', 'units_sold', 'closing_stock',
    'stockout_flag', 'lost_sales_units', 'reorder_point', 'safety_stock'
]) AS profiled(column_name)
LEFT JOIN numbers USING (column_name)
LEFT JOIN quartiles USING (column_name)
GROUP BY ALL
