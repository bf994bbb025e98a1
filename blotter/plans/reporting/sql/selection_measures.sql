-- The counts of each saved selection, and its crimes on the same days a year earlier.
-- uses: selected_days, selected_crimes
WITH prior_days AS (
    SELECT selection_id, (calendar_date - INTERVAL 1 YEAR)::DATE AS report_date FROM selected_days
    UNION
    SELECT selection_id, last_day(make_date(calendar_year - 1, 2, 1))
    FROM selected_days
    WHERE calendar_month = 2
    GROUP BY selection_id, calendar_year
    HAVING count(*) = day(last_day(make_date(calendar_year, 2, 1)))
),
counted AS (
    SELECT c.selection_id,
        nullif(count(*) FILTER (in_range), 0) AS crimes,
        nullif(count(*) FILTER (in_range AND status IN (1, 2)), 0) AS arrests,
        nullif(count(*) FILTER (in_range AND status = 2), 0) AS juvenile_arrests,
        nullif(count(p.report_date), 0) AS prior_crimes
    FROM selected_crimes AS c LEFT JOIN prior_days AS p USING (selection_id, report_date)
    WHERE in_clusters
    GROUP BY c.selection_id
)
SELECT selection_id, crimes, arrests, juvenile_arrests, prior_crimes,
    coalesce(crimes, 0) / prior_crimes - 1 AS crimes_change
FROM report_selections LEFT JOIN counted USING (selection_id)
