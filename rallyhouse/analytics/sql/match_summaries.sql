WITH matches AS (
    SELECT match_date, tournament, round_code, player1_name, player2_name,
           first(pt_winner ORDER BY point_id DESC, pt_winner) AS winner, max(point_id) AS last_point_id,
           count(*) FILTER (pt_winner = 1) AS player1_points, count(*) FILTER (pt_winner = 2) AS player2_points,
           count(second_srv) AS second_serves
    FROM zone_points
    WHERE player1_name <> player2_name AND point_id IS NOT NULL AND pt_winner IN (1, 2)
    GROUP BY ALL)
SELECT match_date, tournament, round_code, player1_name, player2_name,
       if(winner = 1, player1_name, player2_name) AS winner_name, last_point_id, player1_points, player2_points,
       if(winner = 1, player1_points < player2_points, player2_points < player1_points) AS won_with_fewer_points,
       second_serves
FROM matches
