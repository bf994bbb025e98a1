-- The districts with most changed reports in each sliding four-week period.
-- uses: usable_updates
SELECT period_start, district, count(DISTINCT crime_key) AS reports,
    dense_rank() OVER (PARTITION BY period_start ORDER BY reports DESC)::INT AS district_rank
FROM (
    SELECT *, date_trunc('week', changed_at)::DATE - unnest([0, 7, 14, 21]) AS period_start
    FROM usable_updates
    WHERE district <> 0
)
GROUP BY period_start, district
QUALIFY district_rank <= 5
