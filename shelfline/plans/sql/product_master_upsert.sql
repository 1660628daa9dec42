WITH delivered AS (
    SELECT product_id, product_name, category, n_unit_cost::DECIMAL(18, 2) AS unit_cost,
        n_unit_price::DECIMAL(18, 2) AS unit_price, supplier_id
    FROM (FROM (SELECT DISTINCT * FROM $parsed_products) QUALIFY count(*) OVER (PARTITION BY product_id) = 1)
    SEMI JOIN suppliers USING (supplier_id)
    WHERE trim(product_id, $white_space) <> '' AND product_name || category IS NOT NULL
        AND n_unit_cost >= 0 AND n_unit_cost = round(n_unit_cost, 2)
        AND n_unit_price > 0 AND n_unit_price = round(n_unit_price, 2)
)
SELECT d.*, CASE
    WHEN p.product_id IS NULL THEN 'inserted'
    WHEN d IS NOT DISTINCT FROM p THEN 'unchanged'
    ELSE 'updated'
END AS change_type
FROM delivered AS d LEFT JOIN products AS p ON p.product_id = d.product_id
UNION ALL
SELECT *, 'kept' FROM products ANTI JOIN delivered USING (product_id)
