-- Counts and mean age for all sixteen subsets of the profile columns.
-- uses: crime_star
SELECT grouping(report_year, victim_sex, ethnicity_group, victim_age_group)::INT AS rolled_up,
    report_year, victim_sex, ethnicity_group, victim_age_group, count(*) AS crimes,
    nullif(count(*) FILTER (violent = 'Violent'), 0) AS violent_crimes,
    nullif(count(*) FILTER (status IN (1, 2)), 0) AS arrests,
    avg(victim_age) AS mean_age
FROM crime_star
GROUP BY CUBE (report_year, victim_sex, ethnicity_group, victim_age_group)
HAVING count(*) > 0
