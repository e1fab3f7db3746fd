-- The checks of the star in the enclosing statement's `matches` and `fact` tables.
SELECT *, violations = 0 AS passed FROM (
    SELECT 'duplicate_match_key' AS check_name, count(*) AS checked,
           (SELECT count(*) FROM (SELECT 1 FROM matches GROUP BY match_key HAVING count(*) > 1)) AS violations
    FROM matches
    UNION ALL SELECT 'orphan_fact', count(*),
           count(*) FILTER (match_key NOT IN (SELECT match_key FROM matches)) FROM fact
    UNION ALL SELECT 'match_without_facts', count(*),
           count(*) FILTER (match_key NOT IN (SELECT match_key FROM fact)) FROM matches
    UNION ALL SELECT 'null_player_key', count(*), count(*) FILTER (player_key IS NULL) FROM $player_keys
    UNION ALL SELECT 'duplicate_point', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY match_key, point_id HAVING count(point_id) > 1))
    FROM fact
    UNION ALL SELECT 'bad_server', count(*), count(*) - count(*) FILTER (server_id IN (1, 2)) FROM fact
    UNION ALL SELECT 'bad_winner', count(*), count(*) - count(*) FILTER (point_winner_id IN (1, 2)) FROM fact)
