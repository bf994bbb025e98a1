-- Clusters' shares of a year's and bureau's juvenile arrests.
-- uses: crime_star
SELECT *,
    juvenile_arrests / sum(juvenile_arrests) OVER (PARTITION BY report_year, bureau)
        AS juvenile_share
FROM (
    SELECT report_year, bureau, crime_cluster, count(*) AS juvenile_arrests
    FROM crime_star
    WHERE arrest = 'Arrest' AND person_type = 'JUVENILE'
    GROUP BY ALL
)
