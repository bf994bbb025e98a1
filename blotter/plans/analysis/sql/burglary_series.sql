-- Burglaries chained by nearness in place and time.
-- uses: located_facts, cluster_crimes
WITH burglaries AS (
    SELECT * FROM located_facts JOIN cluster_crimes ON main_crime = crime
    WHERE crime_cluster = 'Burglary'
),
links AS (
    SELECT a.crime_key AS node, b.crime_key AS other
    FROM burglaries AS a
    JOIN burglaries AS b ON b.report_date BETWEEN a.report_date - 3 AND a.report_date + 3
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
)
SELECT crime_key, component AS series_id, count(*) OVER series AS series_size,
    min(report_date) OVER series AS first_date, max(report_date) OVER series AS last_date
FROM burglaries JOIN $components ON node = crime_key
WINDOW series AS (PARTITION BY component)
QUALIFY series_size > 1
