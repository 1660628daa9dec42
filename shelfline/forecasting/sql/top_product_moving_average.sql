WITH best AS (
    SELECT product_id, products.product_name FROM inventory JOIN products USING (product_id)
    GROUP BY ALL ORDER BY sum(units_sold) DESC, product_id LIMIT 1
), weeks AS (
    SELECT product_id, best.product_name, week_start, sum(units_sold)::BIGINT AS actual
    FROM inventory JOIN best USING (product_id) GROUP BY ALL
), scored AS (
    SELECT *, avg(actual) OVER (ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS forecast,
        100 * abs(actual - forecast) / nullif(actual, 0) AS abs_pct_error
    FROM weeks QUALIFY row_number() OVER (ORDER BY week_start) > 4
)
SELECT *, avg(abs_pct_error) OVER () AS mape_pct FROM scored
