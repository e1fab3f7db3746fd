WITH records AS (
    SELECT feed_id, match_id, received_at, recorded_at, count(*) AS copies,
           (epoch_us(received_at) - epoch_us(recorded_at)) / 1e6 AS delay
    FROM point_feed GROUP BY ALL),
ordered AS (
    SELECT *, max(recorded_at) OVER (PARTITION BY match_id ORDER BY received_at, feed_id) AS newest FROM records)
SELECT CAST(received_at AS DATE) AS received_day, CAST(sum(copies) AS BIGINT) AS deliveries,
       count(*) AS records, count(*) FILTER (recorded_at IS NULL) AS unstamped,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 600) AS late,
       count(*) FILTER (match_id IS NOT NULL AND recorded_at < newest) AS out_of_order,
       max(delay) AS max_delay_seconds
FROM ordered
GROUP BY 1
