-- Monthly arrests per area against the same month a year earlier.
-- uses: crime_star
SELECT make_date(report_year + years_on, report_month, 1) AS month_start, area,
    nullif(count(*) FILTER (years_on = 0), 0) AS arrests,
    nullif(count(*) FILTER (years_on = 1), 0) AS prior_arrests,
    coalesce(arrests, 0) / prior_arrests - 1 AS arrests_change
FROM (SELECT *, unnest([0, 1]) AS years_on FROM crime_star WHERE status IN (1, 2))
WHERE report_year + years_on <= (SELECT max(report_year) FROM crime_star)
GROUP BY 1, 2
