-- The reports that differ between the two downloads of the open extract.
WITH old_reports AS (WITH source AS (FROM reports_recent) FROM $accepted_rows),
new_reports AS (WITH source AS (FROM reports_refreshed) FROM $accepted_rows),
o AS (SELECT crime_key, report_date, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM old_reports),
n AS (SELECT crime_key, report_date, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM new_reports)
SELECT crime_key,
    CASE WHEN o.cells IS NULL THEN 'added' WHEN n.cells IS NULL THEN 'removed' ELSE 'changed' END
        AS difference,
    CASE WHEN difference = 'changed' THEN array_to_string([
        name FOR name, i IN [
            'crime_key', 'report_date', 'area_code', 'area_name', 'district', 'main_crime',
            'crime_name', 'victim_age', 'victim_sex', 'victim_ethnicity', 'location_type',
            'location_type_name', 'weapon', 'weapon_name', 'status', 'status_name',
            'rounded_street', 'cross_street', 'latitude', 'longitude'
        ] IF o.cells[i] IS DISTINCT FROM n.cells[i]
    ], ',') END AS changed_columns,
    coalesce(n.report_date, o.report_date) AS report_date
FROM o FULL JOIN n USING (crime_key)
WHERE o.cells IS DISTINCT FROM n.cells
