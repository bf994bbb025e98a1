-- The yearly counts with their shares and changes.
-- uses: refresh_report_model, dim_calendar
WITH yearly AS (
    SELECT calendar_year AS report_year,
        nullif(count(crime_key), 0) AS crimes,
        nullif(count(*) FILTER (status IN (1, 2)), 0) AS arrests,
        nullif(count(*) FILTER (status > 2), 0) AS no_arrests,
        nullif(count(*) FILTER (status = 2), 0) AS juvenile_arrests
    FROM dim_calendar LEFT JOIN refresh_report_model ON report_date = calendar_date
    GROUP BY calendar_year
)
SELECT y.*,
    y.crimes / sum(y.crimes) OVER () AS crimes_share,
    y.arrests / sum(y.arrests) OVER () AS arrests_share,
    y.juvenile_arrests / sum(y.juvenile_arrests) OVER () AS juvenile_share,
    coalesce(y.crimes, 0) / p.crimes - 1 AS crimes_change,
    coalesce(y.arrests, 0) / p.arrests - 1 AS arrests_change,
    coalesce(y.juvenile_arrests, 0) / p.juvenile_arrests - 1 AS juvenile_change
FROM yearly AS y LEFT JOIN yearly AS p ON p.report_year = y.report_year - 1
