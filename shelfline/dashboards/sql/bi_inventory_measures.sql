SELECT
    month, region, category, supplier_id, sum(records)::BIGINT AS inventory_records,
    sum(stockouts)::BIGINT AS stockout_records, sum(stockouts) / sum(records) AS stockout_rate,
    1 - sum(stockouts) / sum(records) AS fill_rate, sum(cogs)::DECIMAL(28, 2) AS estimated_cogs,
    avg(stock_value) AS average_weekly_value,
    sum(cogs) / nullif(avg(stock_value), 0) AS inventory_turnover
FROM (
    SELECT month, region, category, supplier_id, count(*) AS records, sum(stockout_flag) AS stockouts,
        sum(units_sold * unit_cost) AS cogs, sum(closing_stock * unit_cost) AS stock_value
    FROM $listed_records
    GROUP BY week_start, CUBE (month, region, category, supplier_id)
)
GROUP BY ALL
