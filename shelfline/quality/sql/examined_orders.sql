-- Each distinct delivered order with its values and one boolean per sales rule.
WITH parsed AS (
    SELECT
        *,
        try_cast(regexp_extract(
            trim(COLUMNS('quantity|.*_price|revenue|synthetic_flag'), $white_space),
            '\A-?[0-9]{1,9}(\.[0-9]{1,6})?\z'
        ) AS DECIMAL(19, 6)) AS "n_\0",
        CASE WHEN regexp_full_match(COLUMNS('order_date|week_start'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND COLUMNS('order_date|week_start') >= '1900'
            THEN try_cast(COLUMNS('order_date|week_start') AS DATE) END AS "d_\0"
    FROM (SELECT *, count(*) AS copies FROM $order_cells GROUP BY ALL)
)
SELECT
    o.*,
    order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1 AS duplicate_id,
    coalesce(trim(order_id, $white_space), '') = '' AS missing_id,
    d_order_date IS NULL OR d_week_start IS NULL AS bad_date,
    (n_quantity > 0 AND n_quantity = floor(n_quantity)) IS NOT TRUE AS bad_quantity,
    len([n FOR n IN [n_catalog_unit_price, n_transaction_unit_price, n_revenue]
        IF n > 0 AND n * 100 = floor(n * 100)]) < 3 AS bad_amount,
    n_synthetic_flag IS DISTINCT FROM 1 AS bad_flag,
    s.store_id IS NULL AS unknown_store,
    p.product_id IS NULL AS unknown_product,
    isodow(d_week_start) <> 1 AS not_monday,
    d_order_date - d_week_start NOT BETWEEN 0 AND 6 AS outside_week,
    n_catalog_unit_price <> p.unit_price AS catalog_mismatch,
    n_transaction_unit_price > n_catalog_unit_price
        OR n_transaction_unit_price < 0.95 * n_catalog_unit_price - 0.01 AS discount_range,
    n_revenue <> n_quantity * n_transaction_unit_price AS revenue_mismatch
FROM parsed AS o
LEFT JOIN stores AS s ON s.store_id = o.store_id
LEFT JOIN products AS p ON p.product_id = o.product_id
