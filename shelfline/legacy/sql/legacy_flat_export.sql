WITH typed AS (
    SELECT DISTINCT store_id, product_id, category, week, supplier_id, COLUMNS('^n_(.*)')::BIGINT AS "\1"
    FROM $parsed_ledger AS l
    WHERE isodow(week) = 1 AND 9 = len([n FOR n IN [
        n_opening_stock, if(l.units_received IS NULL, 0, n_units_received), n_spoilage_units,
        n_units_sold, n_closing_stock, n_stockout_flag, n_lost_sales_units, n_reorder_point,
        n_safety_stock
    ] IF n = floor(n)])
), trimmed AS (
    SELECT *, trim(category, $white_space) AS label FROM typed
)
SELECT
    l.store_id, store_name, region, store_type, l.product_id, product_name,
    CASE WHEN label IS NULL THEN p.category ELSE coalesce(array_to_string([
        if(i > 1 AND regexp_full_match(label[i - 1], '\pL'), lower(label[i]), upper(label[i]))
        FOR i IN range(1, length(label) + 1)
    ], ''), '') END AS category,
    week AS week_start, opening_stock, coalesce(units_received, 0) AS units_received, spoilage_units,
    units_sold, closing_stock, stockout_flag::INT AS stockout_flag, lost_sales_units,
    (lost_sales_units * unit_price)::DECIMAL(28, 2) AS lost_sales_value,
    reorder_point, safety_stock, l.supplier_id, avg_lead_time_days, reliability_score,
    unit_cost, unit_price,
    (closing_stock * unit_cost)::DECIMAL(28, 2) AS inventory_value,
    (units_sold * unit_cost)::DECIMAL(28, 2) AS cogs,
    (spoilage_units * unit_cost)::DECIMAL(28, 2) AS spoilage_cost
FROM trimmed AS l
LEFT JOIN stores AS s ON s.store_id = l.store_id
LEFT JOIN products AS p ON p.product_id = l.product_id
LEFT JOIN suppliers AS v ON v.supplier_id = l.supplier_id
