WITH months AS $monthly_sales_growth, segments AS $segment_sales_ranking,
low AS $latest_stock_below_thresholds, on_hand AS $latest_stock_by_segment,
scored AS $supplier_scorecard, counted(question, answer_rows, units) AS (
    SELECT 'Q03', count(*), sum(units_sold) FROM months
    UNION ALL SELECT 'Q04', count(*), sum(units_sold) FROM $product_sales_ranking
    UNION ALL SELECT 'Q05', count(*), sum(units_sold) FROM segments WHERE dimension = 'category'
    UNION ALL SELECT 'Q06', count(*), sum(units_sold) FROM segments WHERE dimension = 'region'
    UNION ALL SELECT 'Q08', count(*), sum(closing_stock) FROM $latest_records
    UNION ALL SELECT 'Q10', count(*), sum(closing_stock) FROM low WHERE below_reorder_point
    UNION ALL SELECT 'Q11', count(*), sum(closing_stock) FROM low WHERE below_safety_stock
    UNION ALL SELECT 'Q12', count(*), sum(latest_units) FROM on_hand WHERE dimension = 'region'
    UNION ALL SELECT 'Q13', count(*), sum(latest_units) FROM on_hand WHERE dimension = 'category'
    UNION ALL SELECT 'Q14', count(*), sum(units_sold) FROM $monthly_inventory_trend
), answers AS (
    SELECT question, answer_rows, coalesce(units, 0)::BIGINT AS units FROM counted
    UNION ALL SELECT unnest(['Q01', 'Q02', 'Q07']), count(*), NULL FROM months
    UNION ALL SELECT 'Q09', 1, NULL
    UNION ALL SELECT unnest(['Q15', 'Q16', 'Q17']), count(*), NULL FROM scored
    UNION ALL SELECT 'Q18', count(*), NULL FROM scored WHERE inventory_rows > 0
)
SELECT *, answer_rows > 0 OR question IN ('Q10', 'Q11') AS passed FROM answers
