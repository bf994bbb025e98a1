-- Each fact against all facts at its address up to its day.
-- uses: build_crime_fact
WITH pairs AS (
    SELECT own.crime_key, own.report_date - other.report_date AS days_ago
    FROM build_crime_fact AS own JOIN build_crime_fact AS other USING (district, rounded_street)
)
SELECT crime_key, min(days_ago) FILTER (days_ago > 0)::INT AS days_since_previous,
    count(*) FILTER (days_ago BETWEEN 1 AND 365) AS prior_year_reports,
    count(*) FILTER (days_ago = 0) - 1 AS same_day_reports
FROM pairs
GROUP BY crime_key
