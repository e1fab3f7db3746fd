WITH points AS $unambiguous_points,
checked AS (
    SELECT p.match_date, p.tournament, p.round_code, p.player1_name, p.player2_name, p.point_id, p.pts,
           coalesce(if(p.pt_winner = p.svr, after_win, after_loss), '0-0') AS expected_pts, n.pts AS next_pts
    FROM points p
    JOIN points n ON n.match_no = p.match_no AND n.point_id = CAST(p.point_id AS BIGINT) + 1
    JOIN $game_calls AS c ON c.pts = p.pts
    WHERE p.svr IN (1, 2) AND p.pt_winner IN (1, 2) AND (p.gm1 = 6 AND p.gm2 = 6) IS NOT TRUE)
SELECT * FROM checked WHERE expected_pts IS DISTINCT FROM next_pts
