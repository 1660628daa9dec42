-- The classified records of the inventory's latest week.
SELECT * FROM $weekly_risk
WHERE average IS NOT NULL AND week_start = (SELECT max(week_start) FROM inventory)
