-- The player dimension without its ids, whose values are free.
SELECT player_name, sha256(player_name) AS player_key
FROM (SELECT player1_name AS player_name FROM zone_points UNION SELECT player2_name FROM zone_points)
