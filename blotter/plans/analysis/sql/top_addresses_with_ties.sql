-- The ten addresses with most crimes per year and area, with ties.
-- uses: crime_star
SELECT report_year, area, district, rounded_street,
    rank() OVER (PARTITION BY report_year, area ORDER BY count(*) DESC)::INT AS address_rank,
    count(*) AS crimes, nullif(count(*) FILTER (status IN (1, 2)), 0) AS arrests
FROM crime_star
WHERE rounded_street IS NOT NULL
GROUP BY report_year, area, district, rounded_street
QUALIFY address_rank <= 10
