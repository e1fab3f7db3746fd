WITH delivered AS (SELECT * FROM raw_points)
SELECT point_id, set1, set2, gm1, gm2, pts, gm_no, svr, first_srv, second_srv, pt_winner,
       match_date, tournament, round_code, player1_name, player2_name, count(*) AS copies,
       count(DISTINCT [match_id]) AS distinct_ids, count(DISTINCT [tbset]) AS distinct_tbsets,
       count(DISTINCT [notes]) AS distinct_notes, count(DISTINCT [match_id, tbset, notes]) = 1 AS exact_copies
FROM $parsed_ids
WHERE match_date IS NOT NULL AND tournament IS NOT NULL AND pt_winner IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
