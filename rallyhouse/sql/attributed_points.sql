-- Decided points between two different players, with both roles by name.
SELECT *,
       CASE svr WHEN 1 THEN player1_name ELSE player2_name END AS server,
       CASE svr WHEN 1 THEN player2_name ELSE player1_name END AS returner
FROM $decided_points
WHERE player1_name <> player2_name
