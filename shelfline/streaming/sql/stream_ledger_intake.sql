SELECT
    week_start, category, count(*) AS records, sum(units_sold)::BIGINT AS units_sold,
    sum(closing_stock)::BIGINT AS closing_stock, sum(stockout_flag)::BIGINT AS stockouts,
    count(*) - count(units_received_raw) AS missing_receipts
FROM $ledger_clean
GROUP BY ALL
