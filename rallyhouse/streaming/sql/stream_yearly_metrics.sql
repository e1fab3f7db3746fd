WITH delivered AS $live_points,
zone_points AS (SELECT * FROM $parsed_ids WHERE match_date IS NOT NULL AND pt_winner IS NOT NULL),
points AS $named_points
SELECT * FROM $partition_counters
