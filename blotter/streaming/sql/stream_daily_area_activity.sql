-- Upserts per day of change and area.
-- uses: usable_updates, dim_district
SELECT changed_at::DATE AS changed_on, area, count(*) AS upserts,
    count(*) FILTER (status IN (1, 2)) AS arrest_upserts,
    count(*) FILTER (weapon BETWEEN 101 AND 125 OR weapon IN (500, 505)) AS firearm_upserts,
    count(*) FILTER (delivered_on - changed_at::DATE > 7) AS late_upserts
FROM usable_updates LEFT JOIN dim_district USING (district)
WHERE change_kind = 'upsert'
GROUP BY ALL
