SELECT
    product_id, product_name, category, supplier_id, synthetic_revenue, units_sold, synthetic_orders,
    average_selling_price, stockout_rate, lost_sales_units, estimated_lost_sales_value,
    spoilage_units, estimated_spoilage_cost, approx_inventory_turnover,
    rank() OVER (ORDER BY synthetic_revenue DESC)::INT AS revenue_rank,
    rank() OVER (ORDER BY units_sold DESC)::INT AS units_rank
FROM products JOIN $member_kpis ON dimension = 'product_id' AND member = product_id
