-- The delivered ledger with missing cells as null.
SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN COLUMNS(*) END AS "\0"
FROM ledger_raw
