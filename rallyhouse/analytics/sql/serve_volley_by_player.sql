WITH points AS $attributed_points
SELECT year, server AS player_name, count(*) AS serve_points, count(*) FILTER (sv_attempt) AS attempts,
       count(*) FILTER (sv_volley) AS volleys, count(*) FILTER (sv_attempt AND pt_winner = svr) AS attempts_won,
       100 * attempts / serve_points AS attempt_rate, 100 * volleys / nullif(attempts, 0) AS volley_rate,
       100 * attempts_won / nullif(attempts, 0) AS win_rate
FROM $tagged_points
GROUP BY year, server
