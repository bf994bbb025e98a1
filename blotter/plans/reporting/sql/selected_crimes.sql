-- Each saved selection with the crimes that pass its area and sex lists, whatever their date.
-- uses: crime_star
SELECT selection_id, top_n_areas, top_n_crimes, report_date, area, crime_cluster, status,
    report_date BETWEEN coalesce(date_from, '-infinity') AND coalesce(date_to, 'infinity')
        AS in_range,
    coalesce(len(clusters), 0) = 0
        OR list_contains([lower(entry) FOR entry IN clusters], lower(crime_cluster)) AS in_clusters
FROM report_selections
JOIN crime_star
    ON (
        coalesce(len(areas), 0) = 0
        OR list_contains([lower(entry) FOR entry IN areas], lower(area))
    )
    AND (
        coalesce(len(victim_sexes), 0) = 0
        OR list_contains([lower(entry) FOR entry IN victim_sexes], lower(victim_sex))
    )
