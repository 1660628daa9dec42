-- The alerts' columns that do not depend on the forest.
SELECT
    forecast_date, r.week_start AS inventory_week_start, store_id, store_name, region, product_id,
    product_name, p.category, p.supplier_id, supplier_name,
    avg_lead_time_days AS supplier_lead_time_days, closing_stock AS current_stock, safety_stock,
    reorder_point, average AS average_weekly_demand,
    closing_stock / nullif(average, 0) AS weeks_of_supply
FROM $next_week_features AS f
JOIN $current_risk AS r USING (store_id, product_id)
JOIN stores USING (store_id)
JOIN products AS p USING (product_id)
JOIN suppliers AS v ON v.supplier_id = p.supplier_id
