-- Places' and weapon types' shares of a year's arrests for violent crimes.
-- uses: crime_star
SELECT *, arrests / sum(arrests) OVER (PARTITION BY report_year) AS arrests_share
FROM (
    SELECT report_year, location_type, weapon_type, loc_type_description, count(*) AS crimes,
        nullif(count(*) FILTER (status IN (1, 2)), 0) AS arrests
    FROM crime_star
    WHERE violent = 'Violent'
    GROUP BY ALL
)
