WITH spellings AS (
    SELECT category AS raw_value, lower(trim(category, $white_space)) AS folded, count(*) AS row_count
    FROM $ledger_cells WHERE category IS NOT NULL GROUP BY category
), known AS (
    SELECT category, lower(trim(category, $white_space)) AS folded FROM products
)
SELECT raw_value, min(category) AS canonical_value, row_count
FROM spellings LEFT JOIN known USING (folded)
GROUP BY ALL
