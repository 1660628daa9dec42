SELECT
    supplier_id, supplier_name,
    (SELECT count(*) FROM products AS p WHERE p.supplier_id = v.supplier_id) AS product_count,
    avg_lead_time_days, reliability_score, synthetic_revenue, units_sold, stockout_rate,
    lost_sales_units, estimated_lost_sales_value
FROM suppliers AS v JOIN $member_kpis ON dimension = 'supplier_id' AND member = supplier_id
