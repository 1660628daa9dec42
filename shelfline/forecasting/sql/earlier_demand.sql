-- Each record beside itself and each record of its pair up to thirty whole weeks earlier.
SELECT r.*, e.units_sold AS earlier_units
FROM (SELECT *, unnest(range(31))::INT AS weeks_ago FROM inventory) AS r
JOIN inventory AS e
    ON e.store_id = r.store_id AND e.product_id = r.product_id
    AND e.week_start = r.week_start - 7 * weeks_ago
