SELECT
    week_start, count(*) FILTER (units_sold = ordered_units) AS matched_records,
    count(*) FILTER (units_sold <> ordered_units) AS unmatched_records,
    sum(if(units_sold IS NULL, order_count, 0))::BIGINT AS orders_without_record,
    coalesce(sum(units_sold), 0)::BIGINT AS ledger_units, sum(ordered_units)::BIGINT AS ordered_units
FROM $weekly_balances
GROUP BY week_start
