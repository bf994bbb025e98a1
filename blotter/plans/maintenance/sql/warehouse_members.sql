-- The keys of all seven dimensions, each written as 'dimension:key'.
-- uses: dim_crime, dim_status, dim_district, dim_location_type, dim_ethnicity, dim_sex, dim_weapon
SELECT 'crime:' || crime AS member FROM dim_crime
UNION ALL SELECT 'status:' || status FROM dim_status
UNION ALL SELECT 'district:' || district FROM dim_district
UNION ALL SELECT 'location_type:' || location_type FROM dim_location_type
UNION ALL SELECT 'ethnicity:' || victim_ethnicity FROM dim_ethnicity
UNION ALL SELECT 'sex:' || victim_sex FROM dim_sex
UNION ALL SELECT 'weapon:' || weapon FROM dim_weapon
