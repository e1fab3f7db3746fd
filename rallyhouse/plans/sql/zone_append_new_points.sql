SELECT * FROM $cleaned_delivery
EXCEPT
SELECT * FROM zone_points
