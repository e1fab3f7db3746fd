WITH residuals AS (
    SELECT *, num - den * sum(num) OVER cell / sum(den) OVER cell AS residual
    FROM $match_rates
    WINDOW cell AS (PARTITION BY year, round_group, metric)),
rates AS (
    SELECT year, round_group, metric, count(*) AS matches, 100 * sum(num) / sum(den) AS rate,
           196 * sqrt(sum(residual ^ 2) * count(*) / nullif(count(*) - 1, 0)) / sum(den) AS margin
    FROM residuals
    GROUP BY year, round_group, metric)
SELECT r.*, r.rate - p.rate AS rate_change, sqrt(r.margin ^ 2 + p.margin ^ 2) AS change_margin,
       abs(rate_change) > change_margin AS beyond_chance
FROM rates r
LEFT JOIN rates p ON p.year = r.year - 1 AND p.round_group = r.round_group AND p.metric = r.metric
