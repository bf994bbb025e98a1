-- The calendar days in each saved selection's range.
-- uses: dim_calendar
SELECT selection_id, dim_calendar.*
FROM report_selections
JOIN dim_calendar
    ON calendar_date BETWEEN coalesce(date_from, '-infinity') AND coalesce(date_to, 'infinity')
