SELECT
    week_start + 7 AS forecast_date, week_start AS inventory_week_start, store_id, store_name,
    region, product_id, product_name, p.category, p.supplier_id, supplier_name,
    avg_lead_time_days AS supplier_lead_time_days, current_stock, forecast_demand, safety_stock,
    reorder_point, average_weekly_demand,
    current_stock - forecast_demand AS projected_stock_after_forecast,
    current_stock / nullif(average_weekly_demand, 0) AS weeks_of_supply, s.risk_status, risk_reason
FROM $stock_risk_status AS s
JOIN $current_risk AS r USING (store_id, product_id)
JOIN stores USING (store_id)
JOIN products AS p USING (product_id)
JOIN suppliers AS v ON v.supplier_id = p.supplier_id
