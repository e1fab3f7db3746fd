WITH delivered AS (
    SELECT * REPLACE (nullif(match_id, '') AS match_id, nullif(pts, '') AS pts,
                      nullif(first_srv, '') AS first_srv, nullif(second_srv, '') AS second_srv)
    FROM raw_points),
zone_points AS $cleaned_points,
points AS (
    SELECT 'fact' AS layout, CAST(year AS VARCHAR) AS year_text, round_group, rally_1st_serve AS first_srv,
           rally_2nd_serve AS second_srv, point_winner_id AS pt_winner
    FROM $star_schema_build_as_written
    UNION ALL
    SELECT 'csv', match_id[1:4], NULL, first_srv, second_srv, pt_winner FROM delivered),
questions(query_id, scope) AS (VALUES
    ('Q1', 'All Rounds'), ('Q2', 'All Rounds'), ('Q3', 'Late Round'), ('Q4', 'All Rounds'),
    ('Q5', 'Late Round'), ('Q6', 'Late Round'), ('Q6', 'Early Round')),
grid AS (SELECT unnest([2021, 2022, 2023, 2024, 2025]) AS year, * FROM questions),
tested AS (
    SELECT year, query_id, scope, layout, layout = 'fact' AND scope IN ('All Rounds', round_group) AS in_fact,
           CASE query_id WHEN 'Q2' THEN ace WHEN 'Q4' THEN sv_attempt WHEN 'Q5' THEN second_serve
                         WHEN 'Q6' THEN approach ELSE true END AS passes,
           CASE query_id WHEN 'Q4' THEN sv_volley WHEN 'Q5' THEN second_serve_error
                         WHEN 'Q6' THEN pt_winner = 1 ELSE true END AS succeeds
    FROM grid LEFT JOIN $tagged_points AS p ON year_text = CAST(year AS VARCHAR))
SELECT year, query_id, scope, count(*) FILTER (in_fact AND passes) AS optimized_count,
       CASE WHEN query_id >= 'Q4' THEN 100 * CAST(count(*) FILTER (in_fact AND passes AND succeeds) AS DOUBLE)
                                       / nullif(optimized_count, 0) END AS optimized_rate,
       count(*) FILTER (layout = 'csv' AND passes AND succeeds) AS raw_count
FROM tested
GROUP BY year, query_id, scope
