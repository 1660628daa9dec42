-- The flat table stands in for the inventory in the two statements that are borrowed.
WITH inventory AS $legacy_flat_export, worst AS (
    SELECT category, round_even(1000 * sum(stockout_flag) / count(*), 0) / 10 AS rate
    FROM inventory WHERE lower(category) IN (SELECT lower(category) FROM products)
    GROUP BY category ORDER BY avg(stockout_flag) DESC, category LIMIT 1
), correlations AS $supplier_stockout_correlation
SELECT
    round_even(1000 * sum(1 - stockout_flag) / count(*), 0) / 10 AS overall_fill_rate_pct,
    round_even(1000 * sum(stockout_flag) / count(*), 0) / 10 AS overall_stockout_rate_pct,
    round_even(coalesce(sum(lost_sales_value), 0), 0)::BIGINT AS total_lost_sales_value,
    round_even(coalesce(sum(spoilage_cost), 0), 0)::BIGINT AS total_spoilage_cost,
    (SELECT category FROM worst) AS worst_stockout_category,
    (SELECT rate FROM worst) AS worst_stockout_category_rate_pct,
    (
        SELECT region FROM inventory WHERE region IS NOT NULL
        GROUP BY region ORDER BY avg(stockout_flag) DESC, region LIMIT 1
    ) AS worst_stockout_region,
    (SELECT round_even(lead_time_stockout_corr, 2) FROM correlations) AS lead_time_stockout_corr,
    (SELECT round_even(reliability_stockout_corr, 2) FROM correlations) AS reliability_stockout_corr,
    (
        SELECT product_name FROM inventory WHERE product_name IS NOT NULL
        GROUP BY product_id, product_name ORDER BY sum(units_sold) DESC, product_id LIMIT 1
    ) AS demand_forecast_example_product,
    (SELECT round_even(max(mape_pct), 1) FROM $top_product_moving_average) AS demand_forecast_mape_pct
FROM inventory
