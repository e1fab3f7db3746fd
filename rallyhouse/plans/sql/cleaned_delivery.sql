-- The zone rows that the typed delivery gives.
WITH delivered AS (SELECT * FROM raw_points)
SELECT * FROM $cleaned_points
