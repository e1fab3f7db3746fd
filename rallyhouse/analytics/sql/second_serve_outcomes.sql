SELECT year, round_group,
       CASE WHEN contains(second_srv, '@') THEN if(pt_winner = svr, 'returner_unforced', 'server_unforced')
            WHEN pt_winner <> svr AND regexp_matches(second_srv, '[nwdxg]') AND letters = '' THEN 'double_fault'
            ELSE if(pt_winner = svr, 'other_won', 'other_lost') END AS outcome,
       count(*) AS points, 100 * count(*) / sum(count(*)) OVER (PARTITION BY year, round_group) AS share_pct
FROM $decided_points
WHERE second_srv IS NOT NULL
GROUP BY 1, 2, 3
