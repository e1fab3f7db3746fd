WITH zone_points AS $ingest_point_files
SELECT * FROM $yearly_metric_report
