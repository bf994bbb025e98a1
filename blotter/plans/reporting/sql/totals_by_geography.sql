-- The four counts per year at four geographic levels.
-- uses: crime_star
SELECT report_year,
    ['district', 'area', 'bureau', 'city'][1 + bit_count(grouping(bureau, area, district))]
        AS geo_level,
    bureau, area, district, count(*) AS crimes,
    nullif(count(*) FILTER (status IN (1, 2)), 0) AS arrests,
    nullif(count(*) FILTER (status > 2), 0) AS no_arrests,
    nullif(count(*) FILTER (status = 2), 0) AS juvenile_arrests
FROM crime_star
GROUP BY report_year, ROLLUP (bureau, area, district)
