WITH servers AS (
    SELECT year, server AS player_name, count(*) FILTER (regexp_full_match(rally, 'c*[0-9]\+?\*')) AS aces,
           count(*) FILTER (contains(first_srv, '*')) AS star_points, count(*) AS serve_points
    FROM $attributed_points GROUP BY ALL)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY aces DESC, serve_points, player_name) AS INT) AS place,
       player_name, aces, star_points, serve_points
FROM servers
WHERE aces > 0
QUALIFY place <= 10
