WITH serves AS (
    SELECT server, pt_winner = svr AS server_won, unnest([1, 2]) AS serve_no,
           unnest([first_srv, second_srv]) AS code, unnest([second_srv IS NULL, true]) AS is_last
    FROM $attributed_points)
SELECT server AS player_name, serve_no,
       CASE ltrim(code, 'c')[1] WHEN '4' THEN 'wide' WHEN '5' THEN 'body' WHEN '6' THEN 'centre'
                                ELSE 'unknown' END AS direction,
       count(*) AS serves, count(*) FILTER (is_last) AS deciding, count(*) FILTER (is_last AND server_won) AS won,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY server, serve_no) AS share_pct,
       100 * won / nullif(deciding, 0) AS win_rate
FROM serves
WHERE code IS NOT NULL
GROUP BY 1, 2, 3
