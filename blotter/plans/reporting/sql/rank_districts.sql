-- Yearly district ranks within the area and the city.
-- uses: crime_star
WITH ranked AS (
    SELECT report_year, district, area, count(*) AS crimes,
        dense_rank() OVER (PARTITION BY report_year, area ORDER BY count(*) DESC)::INT
            AS rank_in_area,
        rank() OVER (PARTITION BY report_year ORDER BY count(*) DESC)::INT AS city_rank
    FROM crime_star
    GROUP BY report_year, district, area
)
SELECT y.*, p.city_rank - y.city_rank AS places_gained
FROM ranked AS y
LEFT JOIN ranked AS p ON p.report_year = y.report_year - 1 AND p.district = y.district
