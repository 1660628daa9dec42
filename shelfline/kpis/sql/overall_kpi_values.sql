-- The twelve chain-wide figures, without their notes.
SELECT unnest([
    {metric: 'Synthetic Revenue', value: synthetic_revenue::DOUBLE, unit: 'currency'},
    ('Synthetic Orders', synthetic_orders, 'orders'),
    ('Units Sold', units_sold, 'units'),
    ('Synthetic AOV Proxy', synthetic_aov_proxy, 'currency/order'),
    ('Synthetic Average Selling Price', average_selling_price, 'currency/unit'),
    ('Stockout Rate', stockout_rate, 'proportion'),
    ('Record-Based Fill Rate Proxy', 1 - stockout_rate, 'proportion'),
    ('Lost Sales Units', lost_sales_units, 'units'),
    ('Estimated Lost Sales Value', estimated_lost_sales_value, 'currency'),
    ('Spoilage Units', spoilage_units, 'units'),
    ('Estimated Spoilage Cost', estimated_spoilage_cost, 'currency'),
    ('Approx Inventory Turnover', approx_inventory_turnover, 'ratio')
], recursive := true)
FROM $member_kpis
WHERE dimension = 'chain'
