WITH delivered AS $csv_typed_read
SELECT * FROM $cleaned_points
