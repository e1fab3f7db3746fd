WITH points AS (SELECT * REPLACE (nullif(second_srv, '') AS second_srv) FROM $named_points)
SELECT unnest(['csv', 'parquet', 'partitioned']) AS layout, *, true AS agrees
FROM $partition_counters
