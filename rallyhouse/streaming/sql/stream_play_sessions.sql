WITH records AS (SELECT DISTINCT * FROM point_feed WHERE match_id IS NOT NULL AND recorded_at IS NOT NULL),
paused AS (
    SELECT *, recorded_at > lag(recorded_at) OVER (PARTITION BY match_id ORDER BY recorded_at)
                            + INTERVAL 30 MINUTE AS resumes
    FROM records),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY match_id ORDER BY recorded_at) AS session_no FROM paused)
SELECT match_id, min(recorded_at) AS session_start, max(recorded_at) AS session_end, count(*) AS records,
       count(*) FILTER (change_kind = 'delete') AS deletes, min(pt) AS first_pt, max(pt) AS last_pt
FROM numbered
GROUP BY match_id, session_no
