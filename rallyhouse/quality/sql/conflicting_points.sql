SELECT match_date, tournament, round_code, player1_name, player2_name, point_id, count(*) AS versions,
       concat_ws(',',
           if(count(DISTINCT [set1]) > 1, 'set1', NULL), if(count(DISTINCT [set2]) > 1, 'set2', NULL),
           if(count(DISTINCT [gm1]) > 1, 'gm1', NULL), if(count(DISTINCT [gm2]) > 1, 'gm2', NULL),
           if(count(DISTINCT [pts]) > 1, 'pts', NULL), if(count(DISTINCT [gm_no]) > 1, 'gm_no', NULL),
           if(count(DISTINCT [svr]) > 1, 'svr', NULL),
           if(count(DISTINCT [first_srv]) > 1, 'first_srv', NULL),
           if(count(DISTINCT [second_srv]) > 1, 'second_srv', NULL),
           if(count(DISTINCT [pt_winner]) > 1, 'pt_winner', NULL)) AS differing_columns
FROM zone_points
WHERE point_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
