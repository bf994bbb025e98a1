-- The listed districts with the commonest name of their area code.
-- uses: import_district_lookup, stage_reports
WITH area_names AS (
    SELECT area_code, area_name FROM stage_reports
    WHERE area_name IS NOT NULL
    GROUP BY area_code, area_name
    QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY count(*) DESC, area_name) = 1
)
SELECT district, area_name AS area, [$title_case FOR text IN [bureau]][1] AS bureau,
    shape_area, shape_length
FROM import_district_lookup LEFT JOIN area_names USING (area_code)
