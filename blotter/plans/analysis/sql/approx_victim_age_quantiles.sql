-- Percentiles of victim ages.
-- uses: crime_star
SELECT report_year, crime_cluster, victim_sex, count(*) AS victims,
    list_sort(list(victim_age))[(victims + 9) // 10] AS age_p10,
    list_sort(list(victim_age))[(victims + 1) // 2] AS age_p50,
    list_sort(list(victim_age))[(victims * 9 + 9) // 10] AS age_p90
FROM crime_star
WHERE victim_age IS NOT NULL
GROUP BY report_year, crime_cluster, victim_sex
