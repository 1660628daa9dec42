SELECT
    category, count(turns) AS pair_count, avg(turns) AS turnover,
    round_even(365 / nullif(avg(turns), 0), 1) AS days_of_inventory
FROM (
    SELECT i.category, CASE WHEN avg(closing_stock * unit_cost) > 0
        THEN sum(units_sold * unit_cost) / avg(closing_stock * unit_cost) END AS turns
    FROM inventory AS i JOIN products USING (product_id)
    GROUP BY i.category, store_id, product_id
)
GROUP BY ALL
