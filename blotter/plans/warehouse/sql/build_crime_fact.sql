-- The cleaned facts of all years.
-- uses: stage_reports
WITH staged_rows AS (FROM stage_reports)
SELECT * EXCLUDE (area_code, area_name, crime_name, location_type_name, weapon_name, status_name)
FROM $cleaned_rows
