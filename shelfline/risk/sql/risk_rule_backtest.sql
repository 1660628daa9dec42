SELECT
    r.category, risk_status, count(*) AS records, sum(n.stockout_flag)::BIGINT AS next_week_stockouts,
    sum(n.lost_sales_units)::BIGINT AS next_week_lost_units,
    avg(n.stockout_flag) AS next_week_stockout_rate
FROM $weekly_risk AS r
JOIN inventory AS n
    ON n.store_id = r.store_id AND n.product_id = r.product_id AND n.week_start = r.week_start + 7
WHERE risk_status IS NOT NULL
GROUP BY ALL
