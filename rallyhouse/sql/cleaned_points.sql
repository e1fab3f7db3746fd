-- The zone rows that the enclosing statement's `delivered` table gives.
SELECT DISTINCT point_id, set1, set2, gm1, gm2, pts, gm_no, svr, first_srv, second_srv, pt_winner,
       match_date, tournament, round_code, player1_name, player2_name
FROM $parsed_ids
WHERE match_date IS NOT NULL AND tournament IS NOT NULL AND pt_winner IS NOT NULL
