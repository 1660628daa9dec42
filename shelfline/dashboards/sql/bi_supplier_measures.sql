SELECT
    s.*, avg(v.avg_lead_time_days) AS average_lead_time, avg(v.reliability_score) AS supplier_reliability
FROM (
    SELECT p.supplier_id, p.category, count(DISTINCT product_id) AS product_count,
        count(week_start) AS inventory_records, avg(stockout_flag) AS stockout_rate
    FROM products AS p SEMI JOIN suppliers USING (supplier_id) LEFT JOIN inventory USING (product_id)
    GROUP BY CUBE (p.supplier_id, p.category) HAVING count(*) > 0
) AS s
JOIN suppliers AS v ON s.supplier_id IS NULL OR v.supplier_id = s.supplier_id
GROUP BY ALL
