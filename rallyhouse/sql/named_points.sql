-- The points that reach the fact.
SELECT * FROM $grouped_points WHERE player1_name IS NOT NULL AND player2_name IS NOT NULL
