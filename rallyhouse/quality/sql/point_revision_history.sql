WITH records AS (
    SELECT DISTINCT *, (change_kind, pts, svr, first_srv, second_srv, pt_winner) AS content FROM point_feed
    WHERE match_id IS NOT NULL AND pt IS NOT NULL AND recorded_at IS NOT NULL),
versions AS (
    SELECT * FROM records
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY match_id, pt ORDER BY recorded_at, feed_id))
SELECT match_id, pt, CAST(row_number() OVER w AS INT) AS version_no, feed_id, change_kind, pts, svr,
       first_srv, second_srv, pt_winner, recorded_at AS valid_from, lead(recorded_at) OVER w AS valid_to,
       lead(feed_id) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY match_id, pt ORDER BY recorded_at, feed_id)
