-- Yearly crimes per district and cluster against the year before.
-- uses: crime_star
SELECT report_year + years_on AS report_year, district, crime_cluster,
    nullif(count(*) FILTER (years_on = 0), 0) AS crimes,
    nullif(count(*) FILTER (years_on = 1), 0) AS prior_crimes,
    coalesce(crimes, 0) / prior_crimes - 1 AS crimes_change
FROM (SELECT *, unnest([0, 1]) AS years_on FROM crime_star)
WHERE report_year + years_on <= (SELECT max(report_year) FROM crime_star)
GROUP BY 1, 2, 3
