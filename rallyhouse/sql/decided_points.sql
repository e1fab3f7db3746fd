-- Named points with a valid server and winner.
SELECT * FROM $named_points WHERE svr IN (1, 2) AND pt_winner IN (1, 2)
