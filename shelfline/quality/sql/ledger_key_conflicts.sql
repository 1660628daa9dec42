WITH keys AS (
    SELECT store_id, product_id, week_start, sum(copies)::BIGINT AS raw_rows, count(*) AS versions,
        count(DISTINCT [COLUMNS(* EXCLUDE (store_id, product_id, week_start, copies))]) > 1 AS "\0"
    FROM (SELECT *, count(*) AS copies FROM $ledger_cells GROUP BY ALL)
    WHERE store_id || product_id || week_start IS NOT NULL
    GROUP BY store_id, product_id, week_start
)
SELECT store_id, product_id, week_start, raw_rows, versions, concat_ws(',',
    if(category, 'category', NULL),
    if(opening_stock, 'opening_stock', NULL),
    if(units_received, 'units_received', NULL),
    if(spoilage_units, 'spoilage_units', NULL),
    if(units_sold, 'units_sold', NULL),
    if(closing_stock, 'closing_stock', NULL),
    if(stockout_flag, 'stockout_flag', NULL),
    if(lost_sales_units, 'lost_sales_units', NULL),
    if(reorder_point, 'reorder_point', NULL),
    if(safety_stock, 'safety_stock', NULL),
    if(supplier_id, 'supplier_id', NULL)
) AS differing_columns
FROM keys
WHERE versions > 1
