-- Facts that describe the same incident.
-- uses: build_crime_fact
SELECT crime_key, min(crime_key) OVER incident AS first_key, count(*) OVER incident AS group_size,
    count(DISTINCT status) OVER incident > 1 AS statuses_differ
FROM build_crime_fact
WHERE rounded_street IS NOT NULL
WINDOW incident AS (
    PARTITION BY report_date, district, rounded_street, main_crime, location_type, victim_age,
        victim_sex, victim_ethnicity
)
QUALIFY group_size > 1
