-- One typed row per accepted report.
-- uses: raw_reports
WITH source AS (FROM raw_reports)
SELECT * FROM $accepted_rows
