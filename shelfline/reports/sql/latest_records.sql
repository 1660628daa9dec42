-- Each pair's record with its greatest week.
SELECT * FROM inventory QUALIFY week_start = max(week_start) OVER (PARTITION BY store_id, product_id)
