WITH delivered AS (SELECT DISTINCT * FROM point_feed WHERE change_kind = 'put')
SELECT r.feed_id, r.match_id, r.pt,
       CASE WHEN bool_or(r.match_date IS NULL OR r.tournament IS NULL OR r.pt IS NULL OR r.pt_winner IS NULL)
                THEN 'invalid'
            WHEN count(z.match_date) = 0 THEN 'new_match'
            WHEN count(*) FILTER (z.point_id = r.pt) = 0 THEN 'new_point'
            WHEN bool_or((z.point_id, z.set1, z.set2, z.gm1, z.gm2, z.pts, z.gm_no, z.svr, z.first_srv,
                          z.second_srv, z.pt_winner) IS NOT DISTINCT FROM
                         (r.point_id, r.set1, r.set2, r.gm1, r.gm2, r.pts, r.gm_no, r.svr, r.first_srv,
                          r.second_srv, r.pt_winner)) THEN 'same'
            ELSE 'changed' END AS status
FROM $parsed_ids AS r LEFT JOIN zone_points z
    ON z.match_date = r.match_date AND z.tournament = r.tournament
    AND z.round_code IS NOT DISTINCT FROM r.round_code
    AND z.player1_name IS NOT DISTINCT FROM r.player1_name
    AND z.player2_name IS NOT DISTINCT FROM r.player2_name
GROUP BY r.feed_id, r.match_id, r.pt
