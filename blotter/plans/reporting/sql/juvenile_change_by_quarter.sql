-- Quarterly juvenile arrests per bureau and violence against the same quarter a year earlier.
-- uses: crime_star
SELECT report_year + years_on AS report_year, report_quarter, bureau, violent,
    nullif(count(*) FILTER (years_on = 0), 0) AS juvenile_arrests,
    nullif(count(*) FILTER (years_on = 1), 0) AS prior_juvenile_arrests,
    coalesce(juvenile_arrests, 0) / prior_juvenile_arrests - 1 AS juvenile_change
FROM (SELECT *, unnest([0, 1]) AS years_on FROM crime_star WHERE status = 2)
WHERE report_year + years_on <= (SELECT max(report_year) FROM crime_star)
GROUP BY 1, 2, 3, 4
