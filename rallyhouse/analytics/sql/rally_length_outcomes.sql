WITH lengths AS (
    SELECT year, serve_no, CAST(length(letters) AS INT) AS strokes, count(*) AS points,
           count(*) FILTER (pt_winner = svr) AS server_won
    FROM $decided_points WHERE rally IS NOT NULL GROUP BY ALL)
SELECT *, 100 * server_won / points AS server_win_rate,
       100 * sum(points) OVER (PARTITION BY year, serve_no ORDER BY strokes)
           / sum(points) OVER (PARTITION BY year, serve_no) AS cumulative_pct
FROM lengths
