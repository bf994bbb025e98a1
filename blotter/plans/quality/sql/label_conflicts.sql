-- The labels of codes that have several.
-- uses: raw_reports
WITH pairs AS (
    SELECT extract_name,
        unnest(['area', 'crime', 'location_type', 'weapon']) AS dim_name,
        unnest([area, crm_cd, premis_cd, weapon_used_cd]) AS raw_code,
        unnest([area_name, crm_cd_desc, premis_desc, weapon_desc]) AS raw_label
    FROM raw_reports
),
labels AS (
    SELECT dim_name, try_cast(raw_code AS SMALLINT) AS code, upper(rtrim(raw_label, ' ')) AS label,
        count(*) FILTER (extract_name = 'archive') AS archive_rows,
        count(*) FILTER (extract_name = 'recent') AS recent_rows
    FROM pairs
    WHERE regexp_full_match(raw_code, ' *[0-9]{1,4} *') AND trim(raw_label, ' ') <> ''
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY dim_name, code) AS label_count FROM labels
QUALIFY label_count > 1
