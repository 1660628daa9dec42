SELECT
    count(*) AS supplier_count,
    nullif(corr(lead_time, rate), 'nan') AS lead_time_stockout_corr,
    nullif(corr(score, rate), 'nan') AS reliability_stockout_corr
FROM (
    SELECT supplier_id, v.avg_lead_time_days AS lead_time,
        round_even(v.reliability_score::DECIMAL(18, 10), 2) AS score,
        round_even(10000 * sum(stockout_flag) / count(*), 0) / 100 AS rate
    FROM inventory JOIN suppliers AS v USING (supplier_id) GROUP BY ALL
)
