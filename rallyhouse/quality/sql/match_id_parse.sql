WITH delivered AS (SELECT * FROM raw_points)
SELECT match_id, gender, match_date, tournament, round_code, player1_name, player2_name,
       CAST(len(fields) AS INT) AS field_count,
       match_date IS NOT NULL AND regexp_full_match(match_id, '[^-]+(-[^-]+){5}') AS well_formed,
       count(*) AS row_count
FROM $parsed_ids
GROUP BY ALL
