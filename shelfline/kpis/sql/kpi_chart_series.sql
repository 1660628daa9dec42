WITH m AS (FROM $kpi_monthly WHERE is_complete_month), c AS $kpi_category, points AS (
    SELECT 'monthly_revenue' AS chart, month AS label, synthetic_revenue::DOUBLE AS value FROM m
    UNION ALL SELECT 'monthly_units', month, units_sold FROM m
    UNION ALL SELECT 'top_product_revenue', product_name, synthetic_revenue FROM $kpi_product
    UNION ALL SELECT 'region_revenue', region, synthetic_revenue FROM $kpi_region
    UNION ALL SELECT 'category_revenue_share', category, synthetic_revenue_share FROM c
    UNION ALL SELECT 'category_stockout_rate', category, stockout_rate FROM c
    UNION ALL SELECT 'category_turnover', category, approx_inventory_turnover FROM c
)
SELECT
    chart,
    row_number() OVER (
        PARTITION BY chart ORDER BY if(chart LIKE 'monthly%', 0, value) DESC NULLS LAST, label
    )::INT AS list_position,
    label, value
FROM points
QUALIFY chart <> 'top_product_revenue' OR list_position <= 10
