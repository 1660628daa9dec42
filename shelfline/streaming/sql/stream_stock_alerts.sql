SELECT
    store_id, product_id, week_start, closing_stock AS current_stock, safety_stock, reorder_point,
    units_sold::DOUBLE AS forecast_demand, average AS average_weekly_demand, risk_status
FROM $weekly_risk
QUALIFY week_start = max(week_start) OVER (PARTITION BY store_id, product_id)
