-- The reports that each cleaning rule touches, per year.
-- uses: stage_reports, build_crime_fact
WITH flags AS (
    SELECT year(f.report_date)::INT AS report_year,
        s.district IS NULL AS district_missing,
        s.victim_age < 0 AS age_negative,
        s.victim_age = 0 AS age_zero,
        f.victim_sex = 'X' AND upper(rtrim(s.victim_sex, ' ')) IS DISTINCT FROM 'X' AS sex_replaced,
        f.victim_ethnicity = 'X' AND upper(rtrim(s.victim_ethnicity, ' ')) IS DISTINCT FROM 'X'
            AS ethnicity_replaced,
        f.location_type = 0 AND s.location_type > 0 AS location_type_dropped,
        f.weapon = 0 AND s.weapon > 0 AS weapon_dropped,
        f.status = 6 AS status_unknown,
        (s.latitude IS NOT NULL AND f.latitude IS NULL)
            OR (s.longitude IS NOT NULL AND f.longitude IS NULL) AS coordinate_zero
    FROM stage_reports AS s JOIN build_crime_fact AS f USING (crime_key)
)
SELECT report_year, repair_name, count(*) FILTER (touched) AS reports,
    reports / count(*) AS report_share
FROM flags UNPIVOT INCLUDE NULLS (touched FOR repair_name IN (COLUMNS(* EXCLUDE (report_year))))
GROUP BY report_year, repair_name
HAVING reports > 0
