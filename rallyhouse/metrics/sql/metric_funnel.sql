WITH delivered AS (SELECT * FROM raw_points),
points AS (
    SELECT CAST(match_id[1:4] AS INT) AS year, first_srv, second_srv, svr, pt_winner,
           if(match_date IS NULL OR tournament IS NULL OR pt_winner IS NULL,
              'dropped', 'usable') AS stage
    FROM $parsed_ids WHERE regexp_matches(match_id, '^[0-9]{4}')
    UNION ALL
    SELECT CAST(year(match_date) AS INT), first_srv, second_srv, svr, pt_winner,
           if(player1_name IS NULL OR player2_name IS NULL, 'unnamed', 'fact')
    FROM $cleaned_points),
tested AS (
    SELECT year, stage,
           unnest(['points', 'aces', 'sv_attempts', 'sv_volleys', 'second_serves',
                   'second_serve_errors', 'approaches', 'approaches_won']) AS counter,
           unnest([true, ace, sv_attempt, sv_volley, second_serve,
                   second_serve_error, approach, approach AND pt_winner = svr]) AS passes
    FROM $tagged_points)
SELECT year, counter,
       count(*) FILTER (stage IN ('dropped', 'usable')) AS raw_count,
       count(*) FILTER (stage = 'dropped') AS dropped,
       count(*) FILTER (stage = 'usable')
           - count(*) FILTER (stage IN ('unnamed', 'fact')) AS repeats,
       count(*) FILTER (stage = 'unnamed') AS unnamed,
       count(*) FILTER (stage = 'fact') AS fact_count
FROM tested
WHERE passes
GROUP BY year, counter
