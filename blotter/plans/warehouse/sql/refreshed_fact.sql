-- The facts once the new download has taken the place of the old one.
WITH source AS (FROM reports_archive UNION ALL FROM reports_refreshed)
SELECT * FROM $fact_rows
