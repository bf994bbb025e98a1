-- Monthly totals per district after all updates.
-- uses: merge_report_updates
SELECT date_trunc('month', report_date)::DATE AS month_start, district, count(*) AS crimes,
    count(*) FILTER (status IN (1, 2)) AS arrests, count(*) FILTER (status = 2) AS juvenile_arrests
FROM merge_report_updates
WHERE report_date >= DATE '2016-01-01'
GROUP BY ALL
