SELECT
    (SELECT min(order_date) FROM $listed_orders) AS first_order_date,
    (SELECT max(order_date) FROM $listed_orders) AS last_order_date,
    (SELECT min(week_start) FROM $listed_records) AS first_week,
    (SELECT max(week_start) FROM $listed_records) AS last_week,
    (SELECT count(DISTINCT week_start) FROM $listed_records) AS recorded_weeks,
    coalesce(string_agg(month, ',' ORDER BY month) FILTER (is_complete_month), '')
        AS complete_months,
    coalesce(string_agg(month, ',' ORDER BY month) FILTER (NOT is_complete_month), '')
        AS partial_months
FROM $kpi_monthly
