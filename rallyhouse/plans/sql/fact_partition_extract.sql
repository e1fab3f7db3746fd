SELECT match_key, point_id, set1, set2, gm1, gm2, pts AS game_score, gm_no AS game_number_in_match,
       svr AS server_id, first_srv AS rally_1st_serve, second_srv AS rally_2nd_serve,
       pt_winner AS point_winner_id, match_date, tournament, round_code, player1_name, player2_name
FROM $named_points
WHERE year = 2024 AND round_group = 'Late Round'
