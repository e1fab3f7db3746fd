WITH approached AS (
    SELECT *, len(regexp_extract_all(split_part(rally, '+', 1), '[fbrsvzopuylmhijktq]')) AS strokes
    FROM $decided_points WHERE contains(rally, '+'))
SELECT year, round_group,
       CASE WHEN strokes = 0 THEN 'serve_volley' WHEN strokes % 2 = 1 THEN 'returner' ELSE 'server' END AS approach_by,
       count(*) AS approaches, count(*) FILTER (pt_winner = if(strokes % 2 = 1, 3 - svr, svr)) AS won,
       100 * won / approaches AS success_rate
FROM approached
GROUP BY 1, 2, 3
