-- The arrests in each year's and area's three most frequent clusters.
-- uses: crime_star
WITH ranked AS (
    SELECT report_year, area, crime_cluster,
        rank() OVER (PARTITION BY report_year, area ORDER BY count(*) DESC)::INT AS cluster_rank
    FROM crime_star
    GROUP BY report_year, area, crime_cluster
)
SELECT crime_key, r.*, report_date, crime_description, person_type, rounded_street
FROM crime_star AS s
JOIN ranked AS r ON r.report_year = s.report_year AND r.crime_cluster = s.crime_cluster
    AND r.area IS NOT DISTINCT FROM s.area
WHERE status IN (1, 2) AND cluster_rank <= 3
