WITH k AS $member_kpis, m AS (FROM $kpi_monthly WHERE is_complete_month), candidates AS (
    SELECT 'top_' || replace(dimension, '_id', '') || '_revenue' AS insight, member,
        synthetic_revenue::DOUBLE AS value
    FROM k WHERE dimension IN ('product_id', 'category', 'region', 'store_id')
    UNION ALL SELECT 'top_product_units', member, units_sold FROM k WHERE dimension = 'product_id'
    UNION ALL SELECT 'top_product_lost_units', member, lost_sales_units FROM k WHERE dimension = 'product_id'
    UNION ALL SELECT 'top_' || replace(dimension, '_id', '') || '_stockout_rate', member, stockout_rate
    FROM k WHERE dimension IN ('product_id', 'supplier_id')
    UNION ALL SELECT unnest(['best_month', 'worst_month']), month, synthetic_revenue FROM m
    UNION ALL SELECT unnest(['biggest_gain', 'biggest_drop']), month, mom_revenue_growth FROM m
)
SELECT * FROM candidates
WHERE value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY insight
    ORDER BY if(insight IN ('worst_month', 'biggest_drop'), value, -value), member
)
