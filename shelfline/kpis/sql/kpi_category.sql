SELECT
    member AS category, synthetic_revenue, synthetic_revenue_share, units_sold, units_share,
    synthetic_orders, average_selling_price, stockout_rate, lost_sales_units,
    estimated_lost_sales_value, spoilage_units, estimated_spoilage_cost, approx_inventory_turnover
FROM $member_kpis
WHERE dimension = 'category'
