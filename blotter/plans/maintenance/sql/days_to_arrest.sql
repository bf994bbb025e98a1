-- The waits until an arrest of the reports that are new in the feed.
-- uses: merge_report_updates, usable_updates, build_crime_fact
WITH waits AS (
    SELECT main_crime, CASE WHEN status IN (1, 2) THEN greatest(0, (
        SELECT min(changed_at)::DATE FROM usable_updates AS u
        WHERE u.crime_key = m.crime_key AND u.status IN (1, 2)
    ) - report_date) END AS wait
    FROM merge_report_updates AS m ANTI JOIN build_crime_fact USING (crime_key)
)
SELECT main_crime, count(*) AS reports, count(wait) AS arrested,
    list_sort(list(wait))[(arrested + 1) // 2]::INT AS median_days,
    list_sort(list(wait))[(arrested * 9 + 9) // 10]::INT AS p90_days,
    avg(wait) AS mean_days
FROM waits
GROUP BY main_crime
