WITH points AS $named_points,
rates AS (
    SELECT *, 100 * CAST(num AS DOUBLE) / nullif(den, 0) AS rate FROM (
        SELECT year, round_group,
               unnest(['ace', 'sv_success', 'second_serve_error', 'approach_success']) AS metric,
               unnest([aces, sv_volleys, second_serve_errors, approaches_won]) AS num,
               unnest([points, sv_attempts, second_serves, approaches]) AS den
        FROM $partition_counters))
SELECT r.*, p.rate AS previous_rate, r.rate - p.rate AS rate_change
FROM rates r LEFT JOIN rates p ON p.year = r.year - 1 AND p.round_group = r.round_group AND p.metric = r.metric
