SELECT
    store_id, product_id, min(week_start) AS first_week, max(week_start) AS last_week,
    count(*) AS weeks_present,
    (SELECT count(DISTINCT week_start) FROM inventory) - count(*) AS weeks_missing,
    count(*) FILTER (step <> 7) AS irregular_steps, max(step)::INT AS longest_step_days,
    continuous AS calendar_is_continuous,
    continuous AND count(*) = (SELECT count(DISTINCT week_start) FROM inventory) AS is_complete
FROM (
    SELECT
        *,
        week_start - lag(week_start) OVER (PARTITION BY store_id, product_id ORDER BY week_start) AS step,
        NOT EXISTS (FROM $inventory_week_steps WHERE step_days <> 7) AS continuous
    FROM inventory
)
GROUP BY store_id, product_id, continuous
