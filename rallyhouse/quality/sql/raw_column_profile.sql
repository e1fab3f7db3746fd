WITH cells AS (
    SELECT unnest(['pt', 'set1', 'set2', 'gm1', 'gm2', 'gm_no', 'svr', 'pt_winner']) AS column_name,
           unnest([pt, set1, set2, gm1, gm2, gm_no, svr, pt_winner]) AS number, NULL AS text
    FROM raw_points
    UNION ALL
    SELECT unnest(['match_id', 'pts', 'tbset', 'first_srv', 'second_srv', 'notes']), NULL,
           unnest([match_id, pts, tbset, first_srv, second_srv, notes])
    FROM raw_points)
SELECT d.column_name, if(column_type = 'INTEGER', 'int', 'string') AS data_type,
       count(c.column_name) AS row_count, count(c.column_name) - count(number) - count(text) AS null_count,
       count(DISTINCT number) + count(DISTINCT text) AS distinct_count,
       coalesce(min(text), CAST(min(number) AS VARCHAR)) AS min_value,
       coalesce(max(text), CAST(max(number) AS VARCHAR)) AS max_value,
       CAST(max(length(text)) AS INT) AS max_length
FROM (DESCRIBE raw_points) d LEFT JOIN cells c ON c.column_name = d.column_name
GROUP BY 1, 2
