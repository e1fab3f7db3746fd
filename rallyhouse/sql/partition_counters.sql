-- The standard counters of the enclosing statement's `points` table per year and round group.
SELECT year, round_group, count(*) AS points, count(*) FILTER (ace) AS aces,
       count(*) FILTER (sv_attempt) AS sv_attempts, count(*) FILTER (sv_volley) AS sv_volleys,
       count(*) FILTER (second_serve) AS second_serves,
       count(*) FILTER (second_serve_error) AS second_serve_errors,
       count(*) FILTER (approach) AS approaches,
       count(*) FILTER (approach AND pt_winner = svr) AS approaches_won
FROM $tagged_points
GROUP BY year, round_group
