WITH listed AS (
    SELECT *, count(DISTINCT [round_code]) OVER (
               PARTITION BY match_date, tournament, player1_name, player2_name) AS listings
    FROM $grouped_points)
SELECT pairing_key AS match_key,
       count(DISTINCT (match_date, tournament, round_code, player1_name, player2_name)) AS matches,
       coalesce(string_agg(DISTINCT round_code, ',' ORDER BY round_code), '') AS rounds, count(*) AS points,
       CAST(sum(if(player1_name IS NULL OR player2_name IS NULL, 0, listings - 1)) AS BIGINT) AS surplus_fact_rows
FROM listed
GROUP BY pairing_key
HAVING matches > 1
