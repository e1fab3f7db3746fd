-- One row per stroke of an attributed point, with the player who hit it.
SELECT *, letters[stroke_no] AS stroke,
       CASE WHEN stroke_no % 2 = 0 THEN server ELSE returner END AS player_name
FROM (SELECT *, unnest(range(1, length(letters) + 1)) AS stroke_no FROM $attributed_points)
