-- Victim groups' shares of a year's and area's crimes.
-- uses: crime_star
SELECT *, crimes / sum(crimes) OVER (PARTITION BY report_year, area) AS crimes_share
FROM (
    SELECT report_year, area, ethnicity_group, sex_description, victim_age_group, count(*) AS crimes
    FROM crime_star
    GROUP BY ALL
)
