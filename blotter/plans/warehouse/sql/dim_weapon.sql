-- Each described weapon with its commonest description, and the unknown member.
-- uses: stage_reports
WITH described AS (SELECT weapon AS code, weapon_name AS label FROM stage_reports)
SELECT code AS weapon, label AS weapon_description FROM $usual_labels WHERE code <> 0
UNION ALL
SELECT 0::SMALLINT, 'Unknown'
