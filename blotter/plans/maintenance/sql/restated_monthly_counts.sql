-- The monthly counts, recomputed as of each delivery and just before it.
-- uses: report_states
WITH moments AS (
    SELECT delivered_on, unnest([delivered_on - 1, delivered_on]) AS known_by
    FROM (SELECT DISTINCT delivered_on FROM report_updates)
),
snapshots AS (
    SELECT m.delivered_on, known_by = m.delivered_on AS is_after, report_date, status
    FROM moments AS m JOIN report_states AS s ON coalesce(s.delivered_on, '-infinity') <= known_by
    QUALIFY step = max(step) OVER (PARTITION BY m.delivered_on, known_by, crime_key)
)
SELECT delivered_on, date_trunc('month', report_date)::DATE AS month_start,
    count(*) FILTER (is_after) AS crimes,
    count(*) FILTER (is_after AND status IN (1, 2)) AS arrests,
    crimes - count(*) FILTER (NOT is_after) AS crimes_delta,
    arrests - count(*) FILTER (NOT is_after AND status IN (1, 2)) AS arrests_delta
FROM snapshots
WHERE report_date IS NOT NULL
GROUP BY 1, 2
HAVING crimes_delta <> 0 OR arrests_delta <> 0
