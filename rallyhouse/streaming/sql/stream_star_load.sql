SELECT match_date, tournament, round_code, player1_name, player2_name, match_key, year, round_group,
       count(player1_name || player2_name) AS fact_rows
FROM $grouped_points
GROUP BY ALL
