-- Daily crimes per area beside those of the same date a year earlier.
-- uses: crime_star, dim_calendar
SELECT calendar_date, area,
    nullif(count(*) FILTER (years_back = 0), 0) AS crimes,
    nullif(count(*) FILTER (years_back = 1), 0) AS prior_crimes
FROM (SELECT calendar_date, unnest([0, 1]) AS years_back FROM dim_calendar)
JOIN crime_star ON report_date = (calendar_date - to_years(years_back))::DATE
GROUP BY ALL
