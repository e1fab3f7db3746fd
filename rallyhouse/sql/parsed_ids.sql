-- The rows of the enclosing statement's `delivered` table with the fields of their match id.
SELECT *, pt AS point_id,
       CASE WHEN regexp_full_match(fields[1], '[0-9]{8}') AND NOT starts_with(fields[1], '0000')
            THEN CAST(try_strptime(fields[1], '%Y%m%d') AS DATE) END AS match_date,
       fields[2] AS gender, fields[3] AS tournament, fields[4] AS round_code,
       fields[5] AS player1_name, fields[6] AS player2_name
FROM (SELECT *, string_split(match_id, '-') AS fields FROM delivered)
