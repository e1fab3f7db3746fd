WITH games AS (
    SELECT *, svr IN (1, 2) AND pt_winner IN (1, 2) AS decided FROM $unambiguous_points
    WHERE gm_no IS NOT NULL
    QUALIFY point_id = max(point_id) OVER (PARTITION BY match_no, gm_no))
SELECT year, tournament,
       count(*) FILTER (decided AND svr = pt_winner AND pts IN ('40-0', '40-15', '40-30', 'AD-40')) AS holds,
       count(*) FILTER (decided AND svr <> pt_winner AND pts IN ('0-40', '15-40', '30-40', '40-AD')) AS breaks,
       count(*) - holds - breaks AS undecided, 100 * holds / nullif(holds + breaks, 0) AS hold_rate
FROM games
GROUP BY year, tournament
