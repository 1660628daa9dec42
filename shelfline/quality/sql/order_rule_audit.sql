WITH counts AS (
    SELECT
        count(*) AS rows_checked,
        count(nullif(COLUMNS('duplicate_id|missing_id|bad_.*|unknown_.*|not_monday|outside_week'), false)),
        count(nullif(COLUMNS('.*_mismatch|discount_range'), false))
    FROM $examined_orders
)
SELECT rule, rows_checked, violations
FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (rows_checked))))
