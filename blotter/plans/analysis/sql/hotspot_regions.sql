-- Hot cells and the connected regions that they form.
-- uses: crime_grid
WITH hot AS (
    SELECT *, [report_year, cell_y, cell_x] AS node FROM crime_grid
    WINDOW same_year AS (PARTITION BY report_year)
    QUALIFY crimes * count(*) OVER same_year >= 2 * sum(crimes) OVER same_year
),
links AS (
    SELECT a.node, b.node AS other FROM hot AS a JOIN hot AS b USING (report_year)
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
)
SELECT report_year, cell_y, cell_x, component[2] AS region_y, component[3] AS region_x,
    count(*) OVER region AS region_cells, sum(crimes) OVER region::BIGINT AS region_crimes
FROM hot JOIN $components USING (node)
WINDOW region AS (PARTITION BY component)
