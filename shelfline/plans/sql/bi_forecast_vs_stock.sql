SELECT
    row_number() OVER (ORDER BY sum(units_sold) DESC, product_name)::INT AS list_position,
    product_name, sum(units_sold)::DOUBLE AS forecast_demand,
    sum(closing_stock)::BIGINT AS current_inventory, count(*) AS alert_count,
    count(*) FILTER (risk_status IN ('STOCKOUT_RISK', 'LOW_STOCK')) AS high_risk_count
FROM $current_risk JOIN stores USING (store_id) JOIN products USING (product_id)
GROUP BY product_name
QUALIFY list_position <= 10
