WITH steps AS (
    SELECT i.*, i.units_received_raw AS receipt, i.opening_stock - e.closing_stock AS difference,
        i.week_start - e.week_start AS days
    FROM inventory AS i
    ASOF LEFT JOIN inventory AS e
        ON e.store_id = i.store_id AND e.product_id = i.product_id AND i.week_start > e.week_start
)
SELECT
    count(*) FILTER (opening_stock + receipt - spoilage_units - units_sold = closing_stock)
        AS rule_a_known_match,
    count(receipt) AS rule_a_known_rows,
    count(*) FILTER (opening_stock - spoilage_units - units_sold = closing_stock) AS rule_b_match,
    count(days) AS transition_rows,
    count(*) FILTER (days = 7) AS transition_seven_day_gaps,
    count(days) FILTER (receipt IS NOT NULL) AS transition_known_receipts,
    count(*) FILTER (difference = receipt) AS transition_known_match,
    count(days) FILTER (receipt IS NULL) AS transition_missing_receipts,
    count(*) FILTER (receipt IS NULL AND difference > 0) AS transition_missing_positive_difference,
    count(*) FILTER (receipt IS NULL AND difference = 0) AS transition_missing_zero_difference,
    count(*) FILTER (receipt IS NULL AND days IS NULL) AS first_rows_missing_receipts
FROM steps
