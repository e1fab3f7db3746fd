WITH records AS (
    SELECT DISTINCT feed_id, string_split(match_id, '-')[3] AS tournament, concat(first_srv, second_srv) AS codes,
           time_bucket(INTERVAL 15 MINUTE, recorded_at) AS quarter_hour
    FROM point_feed WHERE change_kind = 'put' AND recorded_at IS NOT NULL)
SELECT tournament, quarter_hour - to_minutes(minutes_back) AS window_start, count(*) AS records,
       count(*) FILTER (contains(codes, '*')) AS winners, count(*) FILTER (contains(codes, '@')) AS unforced_errors,
       count(*) FILTER (contains(codes, '+')) AS approaches
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM records WHERE tournament IS NOT NULL)
GROUP BY 1, 2
