WITH points AS $named_points,
questions(metric, scope, is_rate) AS (VALUES
    ('q1_points', 'All Rounds', false), ('q2_aces', 'All Rounds', false),
    ('q3_late_points', 'Late Round', false), ('q4_sv_success', 'All Rounds', true),
    ('q5_second_serve_error', 'Late Round', true),
    ('q6_approach_documented', 'Late Round', true), ('q6_approach_documented', 'Early Round', true),
    ('q6_approach_server', 'Late Round', true), ('q6_approach_server', 'Early Round', true)),
grid AS (SELECT unnest([2021, 2022, 2023, 2024, 2025]) AS year, * FROM questions)
SELECT g.year, metric, scope,
       count(p.year) FILTER (CASE metric
           WHEN 'q2_aces' THEN ace
           WHEN 'q4_sv_success' THEN sv_volley
           WHEN 'q5_second_serve_error' THEN second_serve_error
           WHEN 'q6_approach_documented' THEN approach AND pt_winner = 1
           WHEN 'q6_approach_server' THEN approach AND pt_winner = svr
           ELSE true END) AS num,
       CASE WHEN is_rate THEN count(p.year) FILTER (CASE metric
           WHEN 'q4_sv_success' THEN sv_attempt
           WHEN 'q5_second_serve_error' THEN second_serve
           ELSE approach END) END AS den,
       100 * CAST(num AS DOUBLE) / nullif(den, 0) AS rate
FROM grid g LEFT JOIN $tagged_points AS p ON p.year = g.year AND scope IN ('All Rounds', round_group)
GROUP BY g.year, metric, scope, is_rate
