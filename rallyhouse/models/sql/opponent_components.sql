WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([player1_name, player2_name]) AS a, unnest([player2_name, player1_name]) AS b
    FROM zone_points WHERE player1_name <> player2_name),
reached(player_name, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT player_name, b FROM reached JOIN links ON a = other)
SELECT player_name, (SELECT count(*) FROM links WHERE a = player_name) AS opponents,
       min(other) AS component, count(*) AS component_size
FROM reached
GROUP BY player_name
