SELECT player_name, count(*) FILTER (at_stake AND serving) AS faced,
       count(*) FILTER (at_stake AND serving AND won) AS saved,
       count(*) FILTER (at_stake AND NOT serving) AS chances,
       count(*) FILTER (at_stake AND NOT serving AND won) AS converted,
       100 * saved / nullif(faced, 0) AS save_rate, 100 * converted / nullif(chances, 0) AS conversion_rate,
       avg(if(won, 100, 0)) FILTER (serving AND NOT at_stake) AS other_serve_rate
FROM (SELECT *, (pts IN ('0-40', '15-40', '30-40', '40-AD')) IS TRUE AS at_stake FROM $player_points)
GROUP BY player_name
