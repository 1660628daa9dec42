WITH months AS (
    SELECT region, category, month, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM $listed_orders GROUP BY month, CUBE (region, category)
)
SELECT
    m.region, m.category, m.month, m.month IN $spanned_months AS is_complete_month, m.revenue,
    p.revenue AS previous_revenue,
    CASE WHEN m.month IN $spanned_months AND p.month IN $spanned_months AND p.revenue > 0
        THEN (m.revenue - p.revenue) / p.revenue END AS mom_revenue_growth
FROM months AS m
LEFT JOIN months AS p
    ON p.region IS NOT DISTINCT FROM m.region AND p.category IS NOT DISTINCT FROM m.category
    AND p.month = strftime((m.month || '-01')::DATE - 1, '%Y-%m')
