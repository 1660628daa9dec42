WITH stated AS (
    SELECT
        *, (100 * lag(synthetic_revenue) OVER (ORDER BY month))::HUGEINT AS base,
        10000 * ((100 * synthetic_revenue)::HUGEINT - base) AS change
    FROM $kpi_monthly
), months AS (
    SELECT
        'kpi' AS side, month, synthetic_revenue, units_sold, synthetic_orders,
        is_complete_month::INT AS complete,
        if(mom_revenue_growth IS NULL, NULL, round_even(change / base, 0) / 100) AS growth_pct
    FROM stated
    UNION ALL SELECT
        'question', month, synthetic_revenue, units_sold, synthetic_orders, is_complete_month, growth_pct
    FROM $monthly_sales_growth
), sold(side, dimension, member, revenue, units) AS (
    SELECT side, 'month', month, synthetic_revenue, units_sold FROM months
    UNION ALL SELECT 'kpi', 'product', product_id, synthetic_revenue, units_sold FROM $kpi_product
    UNION ALL SELECT 'kpi', 'category', category, synthetic_revenue, units_sold FROM $kpi_category
    UNION ALL SELECT 'kpi', 'region', region, synthetic_revenue, units_sold FROM $kpi_region
    UNION ALL SELECT 'question', 'product', product_id, synthetic_revenue, units_sold
    FROM $product_sales_ranking
    UNION ALL SELECT 'question', dimension, member, synthetic_revenue, units_sold
    FROM $segment_sales_ranking
), figures(side, dimension, member, measure, figure) AS (
    SELECT side, dimension, member, 'revenue_cents', (100 * revenue)::HUGEINT::DOUBLE FROM sold
    UNION ALL SELECT side, dimension, member, 'units_sold', units FROM sold
    UNION ALL SELECT side, 'month', month, 'synthetic_orders', synthetic_orders FROM months
    UNION ALL SELECT side, 'month', month, 'is_complete_month', complete FROM months
    UNION ALL SELECT side, 'month', month, 'growth_pct', growth_pct FROM months
    UNION ALL SELECT 'kpi', 'overall', 'all', 'stockout_rate_pct', 100 * value
    FROM $overall_kpi_values WHERE metric = 'Stockout Rate'
    UNION ALL SELECT 'question', dimension, member, 'stockout_rate_pct', stockout_rate_pct
    FROM $stockout_by_segment WHERE dimension = 'overall'
)
SELECT
    dimension, member, measure, max(figure) FILTER (side = 'kpi') AS kpi_value,
    max(figure) FILTER (side = 'question') AS question_value,
    CASE
        WHEN count(*) = 1 THEN 'only_' || min(side)
        WHEN kpi_value IS NOT DISTINCT FROM question_value THEN 'agrees'
        WHEN round(abs(kpi_value - question_value), 9)
            <= CASE measure WHEN 'growth_pct' THEN 0.01 WHEN 'stockout_rate_pct' THEN 0.0051 END
            THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM figures
GROUP BY dimension, member, measure
