-- Missing, malformed and distinct values per extract and raw column.
-- uses: raw_reports
WITH source AS (FROM raw_reports),
cells AS (
    SELECT * FROM (SELECT * EXCLUDE (defect, staged) FROM $checked_rows)
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (extract_name, malformed_columns)))
    )
)
SELECT extract_name, column_name,
    column_name IN (
        'dr_no', 'date_rptd', 'rpt_dist_no', 'crm_cd', 'vict_sex', 'vict_descent', 'premis_cd',
        'weapon_used_cd', 'status_cd'
    ) AS is_required,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(text) AS null_values,
    count(*) FILTER (trim(text, ' ') = '') AS blank_values,
    count(*) FILTER (list_contains(split(malformed_columns, ','), column_name)) AS malformed_values,
    count(DISTINCT text) FILTER (trim(text, ' ') <> '') AS distinct_values,
    max(length(text))::INT AS max_length
FROM (
    SELECT unnest(['archive', 'recent']) AS extract_name, column_name
    FROM (DESCRIBE reports_archive)
)
LEFT JOIN cells USING (extract_name, column_name)
GROUP BY extract_name, column_name
