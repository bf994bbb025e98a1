-- Each fact with the seven members that it uses, written as 'dimension:key'.
-- uses: build_crime_fact
SELECT crime_key, [
    'district:' || district, 'crime:' || main_crime, 'sex:' || victim_sex,
    'ethnicity:' || victim_ethnicity, 'location_type:' || location_type, 'weapon:' || weapon,
    'status:' || status
] AS members
FROM build_crime_fact
