SELECT
    *, stockout_rows / inventory_rows AS stockout_rate,
    inventory_rows / sum(inventory_rows) OVER (PARTITION BY region) AS record_share,
    stockout_rows / nullif(sum(stockout_rows) OVER (PARTITION BY region), 0) AS stockout_share
FROM (
    SELECT region, supplier_id, reliability_score, count(*) AS inventory_rows,
        sum(stockout_flag)::BIGINT AS stockout_rows
    FROM inventory JOIN stores USING (store_id) JOIN suppliers USING (supplier_id) GROUP BY ALL
)
