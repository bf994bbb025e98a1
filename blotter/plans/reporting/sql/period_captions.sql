-- Each saved selection's calendar years and the three titles.
-- uses: selected_days
SELECT selection_id, min(calendar_year) AS first_year, max(calendar_year) AS last_year,
    concat(last_year, ' Total Crimes') AS crimes_title,
    concat(last_year, ' Juvenile Arrests') AS juvenile_title,
    concat('CRIME TREND [', first_year, '-', last_year, ']') AS trend_title
FROM report_selections LEFT JOIN selected_days USING (selection_id)
GROUP BY selection_id
