-- Each described kind of place with its commonest description, and the unknown member.
-- uses: stage_reports
WITH described AS (SELECT location_type AS code, location_type_name AS label FROM stage_reports)
SELECT code AS location_type, label AS loc_type_description FROM $usual_labels WHERE code <> 0
UNION ALL
SELECT 0::SMALLINT, 'Unknown'
