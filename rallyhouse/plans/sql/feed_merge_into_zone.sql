WITH delivered AS (SELECT * FROM point_feed WHERE pt IS NOT NULL AND change_kind IN ('put', 'delete')),
latest AS (
    SELECT * FROM $parsed_ids
    WHERE match_date IS NOT NULL AND tournament IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_date, tournament, round_code, player1_name, player2_name, pt
                               ORDER BY recorded_at DESC NULLS LAST, feed_id DESC) = 1)
SELECT z.* FROM zone_points z ANTI JOIN latest l
    ON z.match_date = l.match_date AND z.tournament = l.tournament AND z.point_id = l.point_id
    AND z.round_code IS NOT DISTINCT FROM l.round_code
    AND z.player1_name IS NOT DISTINCT FROM l.player1_name
    AND z.player2_name IS NOT DISTINCT FROM l.player2_name
UNION ALL
SELECT point_id, set1, set2, gm1, gm2, pts, gm_no, svr, first_srv, second_srv, pt_winner,
       match_date, tournament, round_code, player1_name, player2_name
FROM latest
WHERE change_kind = 'put' AND pt_winner IS NOT NULL
