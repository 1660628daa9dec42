-- Every KPI of every member of every dimension; the dimension "chain" has the one member "all".
WITH members AS (
    SELECT 'chain' AS dimension, 'all' AS member
    UNION SELECT 'product_id', product_id FROM products
    UNION SELECT 'category', category FROM products
    UNION SELECT 'store_id', store_id FROM stores
    UNION SELECT 'region', region FROM stores
    UNION SELECT 'supplier_id', supplier_id FROM suppliers
), sold AS (
    SELECT dimension, member, sum(revenue) AS revenue, count(*) AS orders, sum(quantity) AS units
    FROM (SELECT *, 'all' AS chain FROM $listed_orders)
    UNPIVOT (member FOR dimension IN (chain, product_id, category, store_id, region, supplier_id))
    GROUP BY ALL
), weekly AS (
    SELECT
        dimension, member, week_start, count(*) AS records, sum(stockout_flag) AS stockouts,
        sum(lost_sales_units) AS lost, sum(lost_sales_units * unit_price) AS lost_value,
        sum(spoilage_units) AS spoiled, sum(spoilage_units * unit_cost) AS spoiled_cost,
        sum(units_sold * unit_cost) AS cogs, sum(closing_stock * unit_cost) AS stock_value,
        sum(closing_stock) FILTER (is_latest) AS on_hand,
        sum(closing_stock * unit_cost) FILTER (is_latest) AS on_hand_value
    FROM (SELECT *, 'all' AS chain FROM $listed_records)
    UNPIVOT (member FOR dimension IN (chain, product_id, category, store_id, region, supplier_id))
    GROUP BY ALL
), stocked AS (
    SELECT dimension, member, avg(stock_value) AS mean_value,
        sum(COLUMNS(* EXCLUDE (dimension, member, week_start)))
    FROM weekly GROUP BY dimension, member
)
SELECT
    dimension, member,
    coalesce(revenue, 0)::DECIMAL(28, 2) AS synthetic_revenue,
    coalesce(revenue, 0) / nullif(sum(revenue) OVER (PARTITION BY dimension), 0) AS synthetic_revenue_share,
    coalesce(units, 0)::BIGINT AS units_sold,
    coalesce(units, 0) / nullif(sum(units) OVER (PARTITION BY dimension), 0) AS units_share,
    coalesce(orders, 0) AS synthetic_orders,
    revenue / orders AS synthetic_aov_proxy,
    revenue / nullif(units, 0) AS average_selling_price,
    stockouts / records AS stockout_rate,
    coalesce(lost, 0)::BIGINT AS lost_sales_units,
    coalesce(lost_value, 0)::DECIMAL(28, 2) AS estimated_lost_sales_value,
    coalesce(spoiled, 0)::BIGINT AS spoilage_units,
    coalesce(spoiled_cost, 0)::DECIMAL(28, 2) AS estimated_spoilage_cost,
    cogs / nullif(mean_value, 0) AS approx_inventory_turnover,
    on_hand::BIGINT AS latest_inventory_units,
    on_hand_value::DECIMAL(28, 2) AS latest_inventory_value
FROM members LEFT JOIN sold USING (dimension, member) LEFT JOIN stocked USING (dimension, member)
