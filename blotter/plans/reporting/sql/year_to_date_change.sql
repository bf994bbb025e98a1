-- Crimes per area and cluster against the year before, with all years cut at the same day.
-- uses: crime_star
SELECT report_year + years_on AS report_year, area, crime_cluster,
    nullif(count(*) FILTER (years_on = 0), 0) AS crimes,
    nullif(count(*) FILTER (years_on = 1), 0) AS prior_crimes,
    coalesce(crimes, 0) / prior_crimes - 1 AS crimes_change
FROM (SELECT *, unnest([0, 1]) AS years_on FROM crime_star)
WHERE report_year + years_on <= (SELECT max(report_year) FROM crime_star)
    AND strftime(report_date, '%m%d') <= (SELECT strftime(max(report_date), '%m%d') FROM crime_star)
GROUP BY 1, 2, 3
