-- Codes with several descriptions or none, descriptions without a code, and unplaced districts.
-- uses: stage_reports, import_district_lookup, district_block_ranges
WITH described AS (
    SELECT unnest(['area', 'crime', 'location_type', 'weapon']) AS dim_name,
        unnest([area_code, main_crime, location_type, weapon]) AS code,
        unnest(
            [area_name] || [$title_case FOR text IN [crime_name, location_type_name, weapon_name]]
        ) AS label
    FROM stage_reports
),
spellings AS (
    SELECT dim_name, code, label, count(*) AS reports,
        count(label) OVER (PARTITION BY dim_name, code) AS labels
    FROM described
    GROUP BY dim_name, code, label
),
unlisted AS (
    SELECT district FROM stage_reports WHERE district <> 0
    EXCEPT SELECT district FROM import_district_lookup
)
SELECT dim_name, code, 'several_descriptions' AS finding, label, reports
FROM spellings WHERE code IS NOT NULL AND label IS NOT NULL AND labels > 1
UNION ALL
SELECT dim_name, code, 'no_description', label, reports
FROM spellings WHERE code IS NOT NULL AND labels = 0
UNION ALL
SELECT dim_name, code, 'description_without_code', label, reports
FROM spellings WHERE code IS NULL AND label IS NOT NULL
UNION ALL
SELECT 'district', district, if(count(block_start) = 0, 'in_no_block', 'in_several_blocks'),
    NULL, NULL
FROM unlisted LEFT JOIN district_block_ranges ON district BETWEEN block_start AND block_end
GROUP BY district
HAVING count(block_start) <> 1
