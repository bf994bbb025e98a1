-- Four dimensions after the codes of the change feed have been added.
-- uses: usable_updates, block_owners, dim_crime, dim_district, dim_location_type, dim_weapon
WITH standing(dim_name, member_key, label) AS (
    SELECT 'crime', * FROM dim_crime
    UNION ALL SELECT 'district', district, area FROM dim_district
    UNION ALL SELECT 'location_type', * FROM dim_location_type
    UNION ALL SELECT 'weapon', * FROM dim_weapon
),
used AS (
    SELECT delivered_on,
        unnest(['crime', 'district', 'location_type', 'weapon']) AS dim_name,
        unnest([main_crime, district, location_type, weapon]) AS member_key,
        unnest([crime_name, NULL, location_type_name, weapon_name]) AS label
    FROM usable_updates
    WHERE change_kind = 'upsert'
),
described AS (SELECT dim_name || member_key AS code, label FROM used)
SELECT *, false AS is_new, NULL::DATE AS first_delivered_on FROM standing
UNION ALL
SELECT dim_name, member_key,
    CASE
        WHEN dim_name = 'district' THEN area
        WHEN dim_name = 'crime' AND member_key = 522
            THEN 'Vehicle, Stolen - Other (Motorized Scooters, Bikes, Etc)'
        ELSE coalesce(usual.label, 'Unknown')
    END,
    true, min(delivered_on)
FROM used
ANTI JOIN standing USING (dim_name, member_key)
LEFT JOIN $usual_labels AS usual ON code = dim_name || member_key
LEFT JOIN block_owners ON district = member_key
GROUP BY 1, 2, 3
