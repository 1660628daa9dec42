SELECT * FROM (
    SELECT
        count(DISTINCT order_id) AS orders, count(*) AS sales_rows,
        min(order_date) AS date_min, max(order_date) AS date_max,
        coalesce(sum(quantity), 0)::BIGINT AS sales_quantity,
        coalesce(sum(revenue) * 100, 0)::BIGINT AS revenue_cents
    FROM sales_orders
) POSITIONAL JOIN (
    SELECT
        count(units_sold) AS inventory_combinations,
        coalesce(sum(units_sold), 0)::BIGINT AS inventory_units_sold,
        count(*) FILTER (ordered_units = units_sold) AS matched_combinations,
        count(*) FILTER (ordered_units <> units_sold) AS unmatched_combinations,
        max(abs(ordered_units - units_sold)) AS maximum_quantity_difference,
        coalesce(sum(ordered_units - units_sold), 0)::BIGINT AS total_quantity_difference,
        coalesce(sum(order_count) FILTER (units_sold IS NULL), 0)::BIGINT AS orders_without_record
    FROM $weekly_balances
)
