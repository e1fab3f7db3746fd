SELECT player_name, stroke, count(*) AS strokes_hit,
       count(*) FILTER (stroke_no = length(letters) AND ends_with(rally, '*')) AS winners,
       count(*) FILTER (stroke_no = length(letters) AND ends_with(rally, '@')) AS unforced_errors,
       count(*) FILTER (stroke_no = length(letters) AND ends_with(rally, '#')) AS forced_errors
FROM $player_strokes
GROUP BY player_name, stroke
