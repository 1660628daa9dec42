SELECT
    count(*) FILTER (closing_stock = 0 AND stockout_flag = 1) AS zero_stock_flag_one,
    count(*) FILTER (closing_stock = 0 AND stockout_flag <> 1) AS zero_stock_flag_zero,
    count(*) FILTER (closing_stock <> 0 AND stockout_flag = 1) AS positive_stock_flag_one,
    count(*) FILTER (closing_stock <> 0 AND stockout_flag <> 1) AS positive_stock_flag_zero
FROM inventory
