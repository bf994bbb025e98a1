-- Crimes and arrests with their card figures, by year and area and in total.
-- uses: crime_star
SELECT *,
    CASE WHEN crimes < 1000000 THEN [$card_label FOR n IN [crimes]][1]
        ELSE printf('%d.%dM', (crimes + 50000) // 1000000, (crimes + 50000) // 100000 % 10)
    END AS crimes_label,
    [$card_label FOR n IN [arrests]][1] AS arrests_label
FROM (
    SELECT ['year_area', 'year', 'area', 'all'][1 + grouping(report_year, area)] AS card_scope,
        report_year, area, count(*) AS crimes,
        nullif(count(*) FILTER (status IN (1, 2)), 0) AS arrests
    FROM crime_star
    GROUP BY CUBE (report_year, area)
    HAVING count(*) > 0
)
