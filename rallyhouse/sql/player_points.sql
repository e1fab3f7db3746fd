-- Each attributed point twice, once as each player saw it.
SELECT *, server AS player_name, true AS serving, pt_winner = svr AS won FROM $attributed_points
UNION ALL
SELECT *, returner, false, pt_winner <> svr FROM $attributed_points
