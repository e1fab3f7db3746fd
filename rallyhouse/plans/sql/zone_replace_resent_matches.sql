WITH fresh AS $cleaned_delivery,
sides AS (
    SELECT *, 'stored' AS side FROM zone_points
    UNION ALL SELECT *, 'delivered' FROM fresh
    UNION ALL SELECT *, 'both' FROM (SELECT * FROM fresh INTERSECT SELECT * FROM zone_points)),
matches AS (
    SELECT match_date, tournament, round_code, player1_name, player2_name,
           count(*) FILTER (side = 'stored') AS old_rows, count(*) FILTER (side = 'delivered') AS new_rows,
           count(*) FILTER (side = 'both') AS same_rows
    FROM sides GROUP BY ALL)
SELECT match_date, tournament, round_code, player1_name, player2_name,
       CASE WHEN new_rows = 0 THEN 'kept' WHEN old_rows = 0 THEN 'inserted'
            WHEN same_rows = old_rows AND same_rows = new_rows THEN 'unchanged' ELSE 'replaced' END AS action,
       old_rows AS rows_before, if(new_rows = 0, old_rows, new_rows) AS rows_after,
       new_rows - same_rows AS rows_added, if(new_rows = 0, 0, old_rows - same_rows) AS rows_removed
FROM matches
