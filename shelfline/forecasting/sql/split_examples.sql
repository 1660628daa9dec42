-- The records with thirty weeks of history, each marked as training or test.
SELECT *, CASE WHEN cut > 0 THEN if(position <= cut, 'train', 'test') END AS side
FROM (
    SELECT *, dense_rank() OVER (ORDER BY date) AS position, count(DISTINCT date) OVER () * 4 // 5 AS cut
    FROM $demand_features WHERE rolling_mean_30 IS NOT NULL
)
