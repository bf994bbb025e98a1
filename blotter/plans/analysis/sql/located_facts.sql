-- The facts from 2016 with a believable position, and their grid cells.
-- uses: build_crime_fact
SELECT *, floor(latitude::DOUBLE * 256)::INT AS cell_y,
    floor(longitude::DOUBLE * 256)::INT AS cell_x
FROM build_crime_fact
WHERE report_date >= DATE '2016-01-01' AND latitude > 0 AND longitude < 0
