WITH last_points AS (
    SELECT match_date, tournament, round_code, player1_name, player2_name,
           CAST(set1 AS BIGINT) + set2 + 1 AS set_no, CAST(gm1 AS BIGINT) + if(pt_winner = 1, 1, 0) AS games1,
           CAST(gm2 AS BIGINT) + if(pt_winner = 2, 1, 0) AS games2, gm1 = 6 AND gm2 = 6 AS tiebreak
    FROM $unambiguous_points
    WHERE set1 IS NOT NULL AND set2 IS NOT NULL AND gm1 IS NOT NULL AND gm2 IS NOT NULL AND pt_winner IN (1, 2)
    QUALIFY point_id = max(point_id) OVER (PARTITION BY match_no, CAST(set1 AS BIGINT) + set2))
SELECT *, (greatest(games1, games2) = 7 AND least(games1, games2) = 6)
          OR (greatest(games1, games2) >= 6 AND abs(games1 - games2) >= 2) AS finished
FROM last_points
