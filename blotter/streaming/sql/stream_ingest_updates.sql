-- The change log.
-- uses: usable_updates
SELECT * EXCLUDE (area_code, area_name, crime_name, location_type_name, weapon_name, status_name)
FROM usable_updates
