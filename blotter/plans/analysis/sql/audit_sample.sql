-- The 25 reports of each year and area whose numbers have the smallest digests.
-- uses: crime_star
SELECT crime_key, report_year, area, count(*) OVER stratum AS stratum_crimes,
    stratum_crimes / least(stratum_crimes, 25) AS weight
FROM crime_star
WINDOW stratum AS (PARTITION BY report_year, area)
QUALIFY row_number() OVER (stratum ORDER BY sha256(crime_key::VARCHAR)) <= 25
