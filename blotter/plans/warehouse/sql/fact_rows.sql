-- Piece: the facts of the raw rows in `source`.
WITH staged_rows AS $accepted_rows
SELECT * EXCLUDE (area_code, area_name, crime_name, location_type_name, weapon_name, status_name)
FROM $cleaned_rows
