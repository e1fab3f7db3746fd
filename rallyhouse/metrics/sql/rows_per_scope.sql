-- The fact rows of each season, by round group and together.
SELECT year, coalesce(round_group, 'All Rounds') AS scope, count(*) AS "rows"
FROM $named_points
GROUP BY year, ROLLUP (round_group)
