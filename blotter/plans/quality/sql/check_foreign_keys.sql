-- Staged codes without a member, before any repair.
-- uses: stage_reports, import_district_lookup, dim_crime, dim_sex, dim_ethnicity
-- uses: dim_location_type, dim_weapon
WITH reports AS (
    SELECT * REPLACE (
        upper(rtrim(victim_sex, ' ')) AS victim_sex,
        upper(rtrim(victim_ethnicity, ' ')) AS victim_ethnicity,
        upper(rtrim(status, ' ')) AS status
    )
    FROM stage_reports
),
orphans(dim_name, orphan_key, report_date) AS (
    SELECT 'district', district::VARCHAR, report_date
    FROM reports ANTI JOIN import_district_lookup USING (district)
    UNION ALL SELECT 'crime', main_crime::VARCHAR, report_date
    FROM reports ANTI JOIN dim_crime ON main_crime = crime
    UNION ALL SELECT 'sex', victim_sex, report_date
    FROM reports ANTI JOIN dim_sex USING (victim_sex)
    UNION ALL SELECT 'ethnicity', victim_ethnicity, report_date
    FROM reports ANTI JOIN dim_ethnicity USING (victim_ethnicity)
    UNION ALL SELECT 'location_type', location_type::VARCHAR, report_date
    FROM reports ANTI JOIN dim_location_type USING (location_type)
    UNION ALL SELECT 'weapon', weapon::VARCHAR, report_date
    FROM reports ANTI JOIN dim_weapon USING (weapon)
    UNION ALL SELECT 'status', status, report_date
    FROM reports WHERE coalesce(status, '') NOT IN ('AA', 'JA', 'AO', 'JO', 'IC')
)
SELECT dim_name, orphan_key, count(*) AS reports,
    min(report_date) AS first_date, max(report_date) AS last_date
FROM orphans
GROUP BY ALL
