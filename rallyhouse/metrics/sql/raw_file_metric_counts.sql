WITH points AS $text_records
SELECT year, count(match_id) AS points, count(*) FILTER (ace) AS aces,
       count(*) FILTER (sv_attempt) AS sv_attempts, count(*) FILTER (sv_volley) AS sv_volleys,
       count(*) FILTER (second_serve) AS second_serves,
       count(*) FILTER (second_serve_error) AS second_serve_errors,
       count(*) FILTER (approach) AS approaches,
       count(*) FILTER (approach AND player1_won) AS approaches_player1
FROM (SELECT unnest([2021, 2022, 2023, 2024, 2025]) AS year) AS years
LEFT JOIN $tagged_points AS p ON match_id[1:4] = CAST(year AS VARCHAR)
GROUP BY year
