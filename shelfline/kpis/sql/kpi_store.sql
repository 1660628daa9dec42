SELECT
    store_id, store_name, region, store_type, synthetic_revenue, units_sold, synthetic_orders,
    synthetic_aov_proxy, stockout_rate, latest_inventory_units, latest_inventory_value
FROM stores JOIN $member_kpis ON dimension = 'store_id' AND member = store_id
