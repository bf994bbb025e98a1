-- Yearly crimes per million units of a district's surface.
-- uses: refresh_report_model, dim_calendar, dim_district
WITH yearly AS (
    SELECT calendar_year AS report_year, district, shape_area::DOUBLE AS surface, (
        SELECT count(*) FROM refresh_report_model AS m
        WHERE m.district = d.district AND year(report_date) = calendar_year
    ) AS crimes
    FROM dim_district AS d, (SELECT DISTINCT calendar_year FROM dim_calendar)
    WHERE shape_area > 0
)
SELECT report_year, district, crimes, crimes * 1e6 / surface AS density,
    density / nullif(sum(crimes) OVER city * 1e6 / sum(surface) OVER city, 0) AS density_ratio
FROM yearly
WINDOW city AS (PARTITION BY report_year)
