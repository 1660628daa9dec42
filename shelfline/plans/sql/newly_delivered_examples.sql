-- The records that a saved forest scores, with the columns that do not depend on it.
WITH merged_records AS MATERIALIZED (SELECT * EXCLUDE (change_type) FROM $inventory_upsert)
SELECT
    date, store_id, product_id, units_sold AS actual_demand, lag_1 AS naive_prediction, rolling_mean_7
FROM (WITH inventory AS (FROM merged_records) FROM $demand_features)
WHERE rolling_mean_30 IS NOT NULL AND date > (SELECT max(week_start) FROM inventory)
    AND EXISTS (FROM $split_examples)
