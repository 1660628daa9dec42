WITH covered AS (
    SELECT strftime(day, '%Y-%m') AS month
    FROM (SELECT DISTINCT week_start + unnest(range(7))::INT AS day FROM $listed_records)
    GROUP BY ALL HAVING count(*) = dayofmonth(last_day(min(day)))
), months AS (
    SELECT
        month, min(year(order_date) * 12 + month(order_date)) AS ordinal,
        month IN (FROM covered) AS complete, sum(revenue) AS revenue, count(*) AS orders,
        sum(quantity)::BIGINT AS units
    FROM $listed_orders GROUP BY month
)
SELECT
    m.month, m.complete AS is_complete_month, m.revenue::DECIMAL(28, 2) AS synthetic_revenue,
    m.orders AS synthetic_orders, m.units AS units_sold, m.revenue / m.orders AS synthetic_aov_proxy,
    m.revenue / nullif(m.units, 0) AS average_selling_price,
    (m.revenue - p.revenue) / nullif(p.revenue, 0) AS mom_revenue_growth,
    (m.units - p.units) / nullif(p.units, 0) AS mom_units_growth
FROM months AS m
LEFT JOIN months AS p ON p.ordinal = m.ordinal - 1 AND p.complete AND m.complete
