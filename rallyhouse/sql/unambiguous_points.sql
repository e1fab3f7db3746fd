-- The rows whose point id occurs once in their match, with a number for the match.
SELECT *, dense_rank() OVER (ORDER BY match_date, tournament, round_code, player1_name, player2_name) AS match_no
FROM $grouped_points
WHERE point_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY match_date, tournament, round_code, player1_name, player2_name, point_id) = 1
