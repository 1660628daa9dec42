WITH counted AS (
    SELECT *, (SELECT max(month) FROM $spanned_months) AS latest
    FROM (
        SELECT month, region, category, revenue, quantity, NULL AS stockout_flag FROM $listed_orders
        UNION ALL
        SELECT month, region, category, NULL, NULL, stockout_flag FROM $listed_records
    )
    WHERE month IN $spanned_months
), cards AS (
    SELECT
        region, category, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(quantity) AS orders,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold, avg(stockout_flag) AS stockout_rate,
        latest AS latest_complete_month, sum(revenue) FILTER (month = latest) AS last_revenue,
        sum(revenue) FILTER (month = strftime((latest || '-01')::DATE - 1, '%Y-%m')) AS base
    FROM counted GROUP BY latest, CUBE (region, category)
)
SELECT * EXCLUDE (last_revenue, base),
    CASE WHEN base > 0 THEN coalesce(last_revenue, 0) / base - 1 END AS latest_mom_growth
FROM cards
