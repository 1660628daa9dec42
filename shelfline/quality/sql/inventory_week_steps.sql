SELECT
    week_start, lag(week_start) OVER (ORDER BY week_start) AS previous_week_start,
    (week_start - previous_week_start)::INT AS step_days
FROM (SELECT DISTINCT week_start FROM inventory)
