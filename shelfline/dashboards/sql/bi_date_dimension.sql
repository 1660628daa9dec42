SELECT
    day AS calendar_date, year(day)::INT AS year, 'Q' || quarter(day) AS quarter,
    month(day)::INT AS month_number, monthname(day) AS month_name,
    strftime(day, '%Y-%m') AS year_month, strftime(day, '%Y%m')::INT AS year_month_sort,
    date_trunc('month', day)::DATE AS month_start, weekofyear(day)::INT AS week_number,
    strftime(day, '%Y-%m') IN $spanned_months AS is_complete_month
FROM (
    SELECT unnest(generate_series(
        min(order_date), (SELECT max(week_start) + 7 FROM inventory), INTERVAL 1 DAY
    ))::DATE AS day
    FROM sales_orders
)
