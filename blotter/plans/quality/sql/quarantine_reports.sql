-- The raw rows that the load refuses.
-- uses: raw_reports, stage_reports
WITH source AS (FROM raw_reports)
SELECT extract_name, coalesce(defect, 'key_conflict') AS reason, malformed_columns,
    * EXCLUDE (extract_name, malformed_columns, defect, staged)
FROM $checked_rows
WHERE defect IS NOT NULL OR staged.crime_key NOT IN (SELECT crime_key FROM stage_reports)
