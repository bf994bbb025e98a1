-- Monthly facts and arrests before and after the new download.
-- uses: build_crime_fact, refreshed_fact
SELECT date_trunc('month', report_date)::DATE AS month_start,
    count(*) FILTER (NOT is_after) AS facts_before,
    count(*) FILTER (is_after) AS facts_after,
    count(*) FILTER (NOT is_after AND status <= 2) AS arrests_before,
    count(*) FILTER (is_after AND status <= 2) AS arrests_after
FROM (
    SELECT *, false AS is_after FROM build_crime_fact
    UNION ALL SELECT *, true FROM refreshed_fact
)
GROUP BY month_start
