SELECT
    member AS region, synthetic_revenue, synthetic_revenue_share, units_sold, synthetic_orders,
    synthetic_aov_proxy, average_selling_price, stockout_rate, lost_sales_units,
    estimated_lost_sales_value, latest_inventory_units, latest_inventory_value
FROM $member_kpis
WHERE dimension = 'region'
