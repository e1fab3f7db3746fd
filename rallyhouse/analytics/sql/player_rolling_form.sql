WITH points AS $player_points,
played AS (SELECT DISTINCT player_name, match_date FROM points)
SELECT d.player_name, d.match_date, count(*) FILTER (serving) AS serve_points,
       count(*) FILTER (serving AND won) AS serve_won, count(*) FILTER (NOT serving) AS return_points,
       count(*) FILTER (NOT serving AND won) AS return_won,
       100 * serve_won / nullif(serve_points, 0) AS serve_rate,
       100 * return_won / nullif(return_points, 0) AS return_rate
FROM played d JOIN points p ON p.player_name = d.player_name AND d.match_date - p.match_date BETWEEN 0 AND 363
GROUP BY d.player_name, d.match_date
