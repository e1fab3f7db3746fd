WITH numbered AS (
    SELECT *, point_id - row_number() OVER (PARTITION BY match_no, pt_winner ORDER BY point_id) AS streak
    FROM $unambiguous_points WHERE player1_name <> player2_name AND pt_winner IN (1, 2)),
streaks AS (
    SELECT if(pt_winner = 1, player1_name, player2_name) AS player_name, match_date, match_no, streak,
           count(*) AS points
    FROM numbered GROUP BY ALL)
SELECT player_name, points AS longest_streak, count(*) AS times_reached, min(match_date) AS first_date
FROM (SELECT * FROM streaks QUALIFY points = max(points) OVER (PARTITION BY player_name))
GROUP BY player_name, points
