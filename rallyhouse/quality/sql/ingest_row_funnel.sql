WITH delivered AS (SELECT * FROM raw_points),
staged AS (
    SELECT match_date, CASE WHEN match_date IS NULL OR tournament IS NULL THEN 'no key'
                            WHEN pt_winner IS NULL THEN 'no winner' ELSE 'usable' END AS stage
    FROM $parsed_ids
    UNION ALL
    SELECT match_date, if(player1_name IS NULL OR player2_name IS NULL, 'unnamed', 'fact')
    FROM $cleaned_points)
SELECT CAST(year(match_date) AS INT) AS year,
       count(*) FILTER (stage IN ('no key', 'no winner', 'usable')) AS raw_rows,
       count(*) FILTER (stage = 'no key') AS missing_key_rows,
       count(*) FILTER (stage = 'no winner') AS missing_winner_rows,
       count(*) FILTER (stage = 'usable') - count(*) FILTER (stage IN ('unnamed', 'fact')) AS duplicate_rows,
       count(*) FILTER (stage IN ('unnamed', 'fact')) AS cleaned_rows,
       count(*) FILTER (stage = 'unnamed') AS unnamed_rows,
       count(*) FILTER (stage = 'fact') AS fact_rows
FROM staged
GROUP BY 1
