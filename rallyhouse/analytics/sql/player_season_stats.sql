SELECT year, player_name,
       count(DISTINCT (match_date, tournament, round_code, player1_name, player2_name)) AS matches,
       count(*) FILTER (serving AND serve_no = 1) AS first_serve_points,
       count(*) FILTER (serving AND serve_no = 1 AND won) AS first_serve_won,
       count(*) FILTER (serving AND serve_no = 2) AS second_serve_points,
       count(*) FILTER (serving AND serve_no = 2 AND won) AS second_serve_won,
       count(*) FILTER (NOT serving) AS return_points, count(*) FILTER (NOT serving AND won) AS return_won,
       avg(if(won, 1, 0)) FILTER (NOT serving) / nullif(avg(if(won, 0, 1)) FILTER (serving), 0) AS dominance_ratio
FROM $player_points
GROUP BY year, player_name
