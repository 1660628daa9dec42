SELECT
    region, p.category, week_start AS snapshot_week, week_start + 7 AS forecast_week,
    sum(closing_stock)::BIGINT AS current_inventory,
    sum(closing_stock * unit_cost)::DECIMAL(28, 2) AS inventory_value,
    sum(units_sold)::DOUBLE AS forecast_demand, count(*) AS alert_count,
    count(*) FILTER (risk_status = 'STOCKOUT_RISK') AS stockout_risk_count,
    count(*) FILTER (risk_status = 'LOW_STOCK') AS low_stock_count,
    count(*) FILTER (risk_status = 'OVERSTOCK') AS overstock_count,
    count(*) FILTER (risk_status = 'NORMAL') AS normal_count
FROM $current_risk JOIN stores USING (store_id) JOIN products AS p USING (product_id)
GROUP BY week_start, CUBE (region, p.category)
