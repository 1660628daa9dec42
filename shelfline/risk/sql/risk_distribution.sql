SELECT *, coalesce(max(share_pct) OVER () >= 90, false) AS distribution_warning
FROM (
    SELECT risk_status, count(store_id) AS pair_count,
        (round_even(10000 * count(store_id) / nullif(sum(count(store_id)) OVER (), 0), 0) / 100)
            ::DECIMAL(18, 2) AS share_pct
    FROM unnest(['STOCKOUT_RISK', 'LOW_STOCK', 'OVERSTOCK', 'NORMAL']) AS statuses(risk_status)
    LEFT JOIN $current_risk USING (risk_status)
    GROUP BY risk_status
)
