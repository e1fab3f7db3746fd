WITH strokes AS (
    SELECT match_key, point_id, serve_no, svr, year, letters,
           unnest(range(1, length(letters) + 1)) AS stroke_no,
           unnest(regexp_split_to_array(rally, '[fbrsvzopuylmhijktq]')[2:]) AS marks
    FROM $named_points WHERE letters <> '')
SELECT match_key, point_id, serve_no, CAST(stroke_no AS INT) AS stroke_no, letters[stroke_no] AS stroke,
       CASE WHEN svr IN (1, 2) THEN if(stroke_no % 2 = 0, svr, 3 - svr) END AS hitter_id,
       try_cast(regexp_extract(marks, '[123]') AS INT) AS direction, contains(marks, '+') AS is_approach,
       nullif(regexp_extract(marks, '[*@#]'), '') AS ending, year
FROM strokes
