WITH points AS (SELECT * FROM $unambiguous_points WHERE svr IN (1, 2) AND pt_winner IN (1, 2)),
histories AS (
    SELECT p.year, p.match_no, p.point_id, p.pt_winner = p.svr AS held,
           string_agg(if(e.pt_winner = p.svr, 'W', 'L'), '' ORDER BY e.point_id) AS history
    FROM points p JOIN points e
        ON e.match_no = p.match_no AND CAST(p.point_id AS BIGINT) - e.point_id BETWEEN 1 AND 3
    GROUP BY ALL HAVING count(*) = 3)
SELECT year, history, count(*) AS points, count(*) FILTER (held) AS server_won,
       100 * server_won / count(*) AS server_win_rate
FROM histories
GROUP BY year, history
