WITH delivered AS (SELECT * FROM raw_points)
SELECT match_id, pt, set1, set2, gm1, gm2, pts, gm_no, tbset, svr, first_srv, second_srv, notes, pt_winner,
       CASE WHEN match_id IS NULL THEN 'null_id'
            WHEN len(fields) <> 6 THEN 'field_count'
            WHEN match_date IS NULL THEN 'bad_date'
            WHEN pt_winner IS NULL THEN 'null_winner' END AS reason
FROM $parsed_ids
WHERE reason IS NOT NULL
