SELECT year, metric, d.matches AS delivery_matches, d.rate AS delivery_rate,
       z.matches AS zone_matches, z.rate AS zone_rate, d.rate - z.rate AS difference,
       sqrt(d.margin ^ 2 + z.margin ^ 2) AS margin,
       abs(d.rate - z.rate) > sqrt(d.margin ^ 2 + z.margin ^ 2) AS beyond_chance
FROM (WITH zone_points AS $cleaned_delivery SELECT * FROM $season_rate_margins) d
LEFT JOIN $season_rate_margins z USING (year, metric)
