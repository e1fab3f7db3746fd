-- Each tracked rate per season, with its margin.
SELECT year, metric, count(*) AS matches, 100 * sum(num) / sum(den) AS rate,
       196 * sqrt(sum(residual ^ 2) * count(*) / nullif(count(*) - 1, 0)) / sum(den) AS margin
FROM (SELECT *, num - den * sum(num) OVER cell / sum(den) OVER cell AS residual
      FROM $match_rates
      WINDOW cell AS (PARTITION BY year, metric))
GROUP BY year, metric
