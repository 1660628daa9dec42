-- Every record with its four-week average and the status it has if next week repeats it.
SELECT *, CASE
    WHEN average IS NULL THEN NULL
    WHEN closing_stock <= units_sold THEN 'STOCKOUT_RISK'
    WHEN closing_stock - units_sold < safety_stock OR closing_stock <= reorder_point THEN 'LOW_STOCK'
    WHEN closing_stock > 0 AND closing_stock >= 8 * average THEN 'OVERSTOCK'
    ELSE 'NORMAL'
END AS risk_status
FROM (
    SELECT * EXCLUDE (weeks_ago, earlier_units), if(count(*) = 4, avg(earlier_units), NULL) AS average
    FROM $earlier_demand WHERE weeks_ago < 4 GROUP BY ALL
)
