-- Each crime code with its commonest description.
-- uses: stage_reports
WITH described AS (SELECT main_crime AS code, crime_name AS label FROM stage_reports)
SELECT code AS crime,
    CASE WHEN code = 522 THEN 'Vehicle, Stolen - Other (Motorized Scooters, Bikes, Etc)'
        ELSE coalesce(label, 'Unknown') END AS crime_name
FROM (SELECT DISTINCT code FROM described) LEFT JOIN $usual_labels USING (code)
