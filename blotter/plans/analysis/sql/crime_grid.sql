-- Yearly crimes per grid cell and around it.
-- uses: located_facts
WITH cells AS (
    SELECT year(report_date)::INT AS report_year, cell_y, cell_x, count(*) AS crimes,
        count(*) FILTER (status IN (1, 2)) AS arrests
    FROM located_facts
    GROUP BY ALL
)
SELECT own.*, sum(other.crimes)::BIGINT AS nearby_crimes
FROM cells AS own
JOIN (SELECT *, unnest([-1, 0, 1]) AS up FROM cells) AS other
    ON other.report_year = own.report_year AND other.cell_y + up = own.cell_y
    AND abs(other.cell_x - own.cell_x) <= 1
GROUP BY ALL
