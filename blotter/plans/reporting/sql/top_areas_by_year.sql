-- Each year's areas in the first five dense ranks.
-- uses: crime_star
WITH yearly AS (
    SELECT report_year, area, count(*) AS crimes,
        nullif(count(*) FILTER (status IN (1, 2)), 0) AS arrests
    FROM crime_star
    GROUP BY ALL
)
SELECT y.report_year, y.area,
    dense_rank() OVER (PARTITION BY y.report_year ORDER BY y.crimes DESC)::INT AS area_rank,
    y.crimes, y.arrests, p.crimes AS prior_crimes, y.crimes / p.crimes - 1 AS crimes_change
FROM yearly AS y
LEFT JOIN yearly AS p ON p.report_year = y.report_year - 1 AND p.area IS NOT DISTINCT FROM y.area
QUALIFY area_rank <= 5
