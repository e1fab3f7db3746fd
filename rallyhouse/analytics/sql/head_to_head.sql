SELECT player_a, player_b, count(*) AS matches, count(*) FILTER (winner_name = player_a) AS wins_a,
       count(*) FILTER (winner_name = player_b) AS wins_b,
       CAST(sum(if(player1_name = player_a, player1_points, player2_points)) AS BIGINT) AS points_a,
       CAST(sum(if(player1_name = player_b, player1_points, player2_points)) AS BIGINT) AS points_b,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM (SELECT *, least(player1_name, player2_name) AS player_a, greatest(player1_name, player2_name) AS player_b
      FROM $match_summaries)
GROUP BY player_a, player_b
