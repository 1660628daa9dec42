SELECT
    i.category, sum(spoilage_units)::BIGINT AS total_spoiled_units,
    sum(spoilage_units * unit_cost)::DECIMAL(28, 2) AS total_spoilage_cost
FROM inventory AS i JOIN products USING (product_id)
GROUP BY ALL
