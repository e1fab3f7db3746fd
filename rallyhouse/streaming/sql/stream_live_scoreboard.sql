SELECT match_id, count(*) OVER w AS live_points, count(*) FILTER (pt_winner = 1) OVER w AS player1_points,
       count(*) FILTER (pt_winner = 2) OVER w AS player2_points, pt AS last_pt, set1, set2, gm1, gm2, pts, svr
FROM $live_points
WINDOW w AS (PARTITION BY match_id)
QUALIFY pt = max(pt) OVER w
