SELECT round_code, round_group,
       count(DISTINCT (match_date, tournament, player1_name, player2_name)) AS matches, count(*) AS points,
       100 * CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY round_group) AS share_pct
FROM $grouped_points
GROUP BY round_code, round_group
