WITH refreshed AS (SELECT * FROM zone_points UNION ALL SELECT * FROM $zone_append_new_points)
SELECT * FROM (WITH zone_points AS (SELECT * FROM refreshed) SELECT * FROM $yearly_metric_report)
