-- Every zone row with its season, round group, match keys and the rally that was played out.
SELECT *,
       CAST(year(match_date) AS INT) AS year,
       CASE WHEN round_code IN ('F', 'SF', 'Q') THEN 'Late Round' ELSE 'Early Round' END AS round_group,
       sha256(concat_ws('|', match_date, tournament, round_code, player1_name, player2_name)) AS match_key,
       sha256(concat_ws('|', match_date, tournament, player1_name, player2_name)) AS pairing_key,
       coalesce(second_srv, first_srv) AS rally,
       CASE WHEN second_srv IS NULL THEN 1 ELSE 2 END AS serve_no,
       regexp_replace(coalesce(second_srv, first_srv), '[^fbrsvzopuylmhijktq]', '', 'g') AS letters
FROM zone_points
