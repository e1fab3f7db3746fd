-- The servers that are clustered into styles, with their features.
SELECT server AS player_name, count(*) AS serve_points,
       avg(CAST(contains(rally, '*') AS INT)) AS winner_share,
       avg(CAST(rally[2] = '+' AS INT)) AS sv_share,
       avg(CAST(regexp_matches(rally, '[vzopjk]') AS INT)) AS net_share,
       avg(CAST(regexp_matches(rally, '[rs]') AS INT)) AS slice_share
FROM $attributed_points
WHERE rally IS NOT NULL
GROUP BY server
HAVING count(*) >= 100
