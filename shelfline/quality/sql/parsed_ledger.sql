-- Each distinct ledger row with its copies, its date and, as n_CELL, its numbers.
SELECT
    *,
    try_cast(regexp_extract(
        trim(COLUMNS('.*(?:stock|units|point).*'), $white_space), '\A-?[0-9]{1,9}(\.[0-9]{1,6})?\z'
    ) AS DECIMAL(15, 6)) AS "n_\0",
    CASE WHEN regexp_full_match(week_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND week_start >= '1900'
        THEN try_cast(week_start AS DATE) END AS week
FROM (SELECT *, count(*) AS copies FROM $ledger_cells GROUP BY ALL)
