-- The facts and their usable updates, numbered per report in the order of taking effect.
-- uses: build_crime_fact, usable_updates
SELECT * EXCLUDE (area_code, area_name, crime_name, location_type_name, weapon_name, status_name),
    row_number() OVER (PARTITION BY crime_key ORDER BY changed_at NULLS FIRST, update_id) AS step
FROM (FROM build_crime_fact UNION ALL BY NAME FROM usable_updates)
