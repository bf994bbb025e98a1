-- The four counts per status attribute, where a count's own column does not restrict it.
-- uses: crime_star, dim_status
WITH attributes AS (
    SELECT status, unnest(['status', 'person_type', 'status_name']) AS grouped_by,
        unnest([status::VARCHAR, upper(person_type), status_name]) AS own_member
    FROM dim_status
),
seen AS (
    SELECT report_year, grouped_by, member, status, member IS NOT DISTINCT FROM own_member AS is_own
    FROM crime_star
    JOIN attributes USING (status)
    JOIN (SELECT DISTINCT grouped_by, own_member AS member FROM attributes) USING (grouped_by)
)
SELECT report_year, grouped_by, member,
    nullif(count(*) FILTER (is_own), 0) AS crimes,
    nullif(count(*) FILTER (status IN (1, 2) AND (is_own OR grouped_by = 'status')), 0) AS arrests,
    nullif(count(*) FILTER (status > 2 AND (is_own OR grouped_by = 'status')), 0) AS no_arrests,
    nullif(count(*) FILTER (status = 2 AND (is_own OR grouped_by <> 'status_name')), 0)
        AS juvenile_arrests
FROM seen
GROUP BY ALL
