-- The model's crimes with the labels of all seven lookups.
-- uses: refresh_report_model, dim_district, cluster_crimes, flag_violent_crimes, dim_sex
-- uses: dim_ethnicity, dim_location_type, dim_weapon, dim_status
SELECT facts.*,
    year(report_date)::INT AS report_year, quarter(report_date)::INT AS report_quarter,
    month(report_date)::INT AS report_month,
    area, split(d.bureau, ' ')[1] AS bureau, upper(split(d.bureau, ' ')[1]) AS bureau_upper,
    crime_description, crime_cluster, violent,
    sex_description, upper(sex_description) AS sex_description_upper,
    ethnicity_description,
    if(victim_ethnicity IN ('A', 'C', 'D', 'F', 'J', 'K', 'V', 'Z'), 'Asian',
        coalesce(MAP {'H': 'Latino', 'W': 'White', 'B': 'Black'}[victim_ethnicity], 'Other')
    ) AS ethnicity_group,
    loc_type_description, weapon_description,
    if(weapon BETWEEN 101 AND 125 OR weapon IN (500, 505), 'Firearm', 'No Firearm') AS weapon_type,
    status_name, upper(person_type) AS person_type,
    if(status IN (1, 2), 'Arrest', 'No Arrest') AS arrest
FROM refresh_report_model AS facts
LEFT JOIN dim_district AS d USING (district)
LEFT JOIN cluster_crimes ON main_crime = crime
LEFT JOIN flag_violent_crimes USING (crime_cluster)
LEFT JOIN dim_sex USING (victim_sex)
LEFT JOIN dim_ethnicity USING (victim_ethnicity)
LEFT JOIN dim_location_type USING (location_type)
LEFT JOIN dim_weapon USING (weapon)
LEFT JOIN dim_status USING (status)
