WITH placed AS (
    SELECT year, round_group, round_code, false AS restated FROM $named_points
    UNION ALL
    SELECT year, CASE WHEN round_code = 'QF' THEN 'Late Round' ELSE round_group END, round_code, true
    FROM $named_points)
SELECT year, round_group, count(*) FILTER (NOT restated) AS rows_before,
       count(*) FILTER (restated) AS rows_after, count(*) FILTER (round_code = 'QF') > 0 AS rewritten
FROM placed
GROUP BY year, round_group
