-- The model's crimes table.
-- uses: build_crime_fact
SELECT * EXCLUDE (latitude, longitude),
    CASE WHEN victim_age > 70 THEN '70+'
        ELSE ((victim_age - 1) // 10 * 10 + 1) || '-' || ((victim_age - 1) // 10 * 10 + 10)
    END AS victim_age_group
FROM build_crime_fact
WHERE report_date >= DATE '2016-01-01'
