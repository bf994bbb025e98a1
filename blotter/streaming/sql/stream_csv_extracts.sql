-- The ledger of the CSV files.
-- uses: csv_records
WITH source AS (FROM csv_records)
SELECT file_name, count(*) AS records, count(*) FILTER (NOT is_good) AS bad_records,
    count(*) FILTER (is_good AND defect IS NOT NULL) AS invalid_reports,
    count(*) FILTER (defect IS NULL) AS loaded_reports,
    min(staged.report_date) AS first_date, max(staged.report_date) AS last_date
FROM $checked_rows
GROUP BY file_name
