SELECT
    (SELECT count(DISTINCT (store_id, product_id)) FROM inventory) AS series,
    (SELECT count(*) FROM inventory) AS observations,
    (SELECT count(*) FROM inventory WHERE units_sold = 0) AS zero_sales_weeks,
    count(*) AS eligible_rows,
    count(DISTINCT date) FILTER (side = 'train') AS train_weeks,
    count(DISTINCT date) FILTER (side = 'test') AS test_weeks,
    count(*) FILTER (side = 'train') AS train_rows,
    count(*) FILTER (side = 'test') AS test_rows,
    min(date) FILTER (side = 'train') AS train_date_min,
    max(date) FILTER (side = 'train') AS train_date_max,
    min(date) FILTER (side = 'test') AS test_date_min,
    max(date) FILTER (side = 'test') AS test_date_max
FROM $split_examples
