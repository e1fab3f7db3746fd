SELECT match_key, point_id,
       sha256(CASE svr WHEN 1 THEN player1_name WHEN 2 THEN player2_name END) AS server_key,
       sha256(CASE svr WHEN 2 THEN player1_name WHEN 1 THEN player2_name END) AS returner_key,
       sha256(CASE pt_winner WHEN 1 THEN player1_name WHEN 2 THEN player2_name END) AS winner_key
FROM $named_points
