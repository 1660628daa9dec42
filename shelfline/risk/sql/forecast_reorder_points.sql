SELECT
    store_id, product_id, closing_stock AS current_stock, safety_stock, reorder_point,
    average AS average_weekly_demand, closing_stock / nullif(average, 0) AS weeks_of_supply,
    avg_lead_time_days AS lead_time_days,
    safety_stock + ceil(average * avg_lead_time_days / 7)::BIGINT AS suggested_reorder_point,
    closing_stock <= suggested_reorder_point AS reorder_now
FROM $current_risk
JOIN products AS p USING (product_id)
JOIN suppliers AS v ON v.supplier_id = p.supplier_id
