-- Listed districts, unlisted ones placed by their block, and district 0.
-- uses: listed_districts, block_owners, build_crime_fact
FROM listed_districts
UNION ALL BY NAME
SELECT district, area, bureau
FROM (
    SELECT district FROM build_crime_fact
    UNION SELECT 0::SMALLINT
    EXCEPT SELECT district FROM listed_districts
)
LEFT JOIN block_owners USING (district)
