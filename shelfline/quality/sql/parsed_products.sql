-- The delivered products with missing cells as null and, as n_CELL, their numbers.
SELECT
    *,
    try_cast(regexp_extract(
        trim(COLUMNS('unit_.*'), $white_space), '\A-?[0-9]{1,9}(\.[0-9]{1,6})?\z'
    ) AS DECIMAL(19, 6)) AS "n_\0"
FROM (
    SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN COLUMNS(*) END AS "\0"
    FROM products_raw
)
