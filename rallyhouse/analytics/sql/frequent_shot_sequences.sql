WITH patterns AS (
    SELECT player_name, substr(letters, stroke_no, 3) AS pattern, count(*) AS occurrences,
           count(*) FILTER (player_name = if(pt_winner = 1, player1_name, player2_name)) AS in_points_won
    FROM $player_strokes WHERE stroke_no + 2 <= length(letters) GROUP BY ALL)
SELECT player_name,
       CAST(row_number() OVER (PARTITION BY player_name ORDER BY occurrences DESC, pattern) AS INT) AS place,
       pattern, occurrences, in_points_won
FROM patterns
QUALIFY place <= 5
