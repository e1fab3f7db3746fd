SELECT * FROM $ingest_point_files
