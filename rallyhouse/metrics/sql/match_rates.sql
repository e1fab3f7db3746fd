-- Numerator and denominator of each tracked rate, for every match that has a denominator.
WITH points AS $named_points
SELECT * FROM (
    SELECT year, round_group,
           unnest(['ace', 'sv_success', 'second_serve_error', 'approach_success']) AS metric,
           unnest([count(*) FILTER (ace), count(*) FILTER (sv_volley),
                   count(*) FILTER (second_serve_error),
                   count(*) FILTER (approach AND pt_winner = svr)]) AS num,
           unnest([count(*), count(*) FILTER (sv_attempt), count(*) FILTER (second_serve),
                   count(*) FILTER (approach)]) AS den
    FROM $tagged_points
    GROUP BY year, round_group, match_date, tournament, round_code, player1_name, player2_name)
WHERE den > 0
