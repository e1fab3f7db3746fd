SELECT match_date, tournament, round_code, player1_name, player2_name,
       earlier + 1 AS first_missing, point_id - 1 AS last_missing, point_id - earlier - 1 AS missing_points
FROM (SELECT *, lag(point_id, 1, 0) OVER (
          PARTITION BY match_date, tournament, round_code, player1_name, player2_name ORDER BY point_id) AS earlier
      FROM zone_points WHERE point_id >= 1)
WHERE point_id - earlier > 1
