-- The Unicode White_Space characters as one text.
SELECT string_agg(chr(point::INT), '')
FROM range(1, 12289) AS points(point)
WHERE point BETWEEN 9 AND 13 OR point = 133 OR regexp_full_match(chr(point::INT), '\pZ')
