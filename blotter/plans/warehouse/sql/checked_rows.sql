-- Piece: the raw rows of `source`, with their defects and, if valid, their `staged` values.
WITH tested AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN NOT regexp_full_match(dr_no, ' *[0-9]{0,18} *') THEN 'dr_no' END,
        CASE WHEN trim(date_rptd, ' ') NOT IN ('', coalesce(strftime(
            try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'), '%m/%d/%Y %I:%M:%S %p'), ''))
            OR date_rptd LIKE '%/0000 %' THEN 'date_rptd' END,
        CASE WHEN NOT regexp_full_match(area, ' *[0-9]{0,4} *') THEN 'area' END,
        CASE WHEN NOT regexp_full_match(rpt_dist_no, ' *[0-9]{0,4} *') THEN 'rpt_dist_no' END,
        CASE WHEN NOT regexp_full_match(crm_cd, ' *[0-9]{0,4} *') THEN 'crm_cd' END,
        CASE WHEN NOT regexp_full_match(vict_age, ' *(-?[0-9]{1,3})? *')
            OR abs(try_cast(vict_age AS BIGINT)) > 255 THEN 'vict_age' END,
        CASE WHEN NOT regexp_full_match(premis_cd, ' *[0-9]{0,4} *') THEN 'premis_cd' END,
        CASE WHEN NOT regexp_full_match(weapon_used_cd, ' *[0-9]{0,4} *') THEN 'weapon_used_cd' END,
        CASE WHEN NOT regexp_full_match(lat, ' *(-?[0-9]{1,3}(\.[0-9]+)?)? *') THEN 'lat' END,
        CASE WHEN NOT regexp_full_match(lon, ' *(-?[0-9]{1,3}(\.[0-9]+)?)? *') THEN 'lon' END
    ), '') AS malformed_columns
    FROM source
)
SELECT *,
    CASE
        WHEN coalesce(trim(dr_no, ' '), '') = '' THEN 'missing_key'
        WHEN coalesce(trim(date_rptd, ' '), '') = '' THEN 'missing_date'
        WHEN coalesce(trim(crm_cd, ' '), '') = '' THEN 'missing_crime'
        WHEN malformed_columns IS NOT NULL THEN 'malformed'
    END AS defect,
    CASE WHEN defect IS NULL THEN struct_pack(
        crime_key := try_cast(dr_no AS BIGINT),
        report_date := try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p')::DATE,
        area_code := try_cast(area AS SMALLINT),
        area_name := CASE WHEN trim(area_name, ' ') <> '' THEN area_name END,
        district := try_cast(rpt_dist_no AS SMALLINT),
        main_crime := try_cast(crm_cd AS SMALLINT),
        crime_name := CASE WHEN trim(crm_cd_desc, ' ') <> '' THEN crm_cd_desc END,
        victim_age := try_cast(vict_age AS SMALLINT),
        victim_sex := CASE WHEN trim(vict_sex, ' ') <> '' THEN vict_sex END,
        victim_ethnicity := CASE WHEN trim(vict_descent, ' ') <> '' THEN vict_descent END,
        location_type := try_cast(premis_cd AS SMALLINT),
        location_type_name := CASE WHEN trim(premis_desc, ' ') <> '' THEN premis_desc END,
        weapon := try_cast(weapon_used_cd AS SMALLINT),
        weapon_name := CASE WHEN trim(weapon_desc, ' ') <> '' THEN weapon_desc END,
        status := CASE WHEN trim(status_cd, ' ') <> '' THEN status_cd END,
        status_name := CASE WHEN trim(status_desc, ' ') <> '' THEN status_desc END,
        rounded_street := CASE WHEN trim(street_location, ' ') <> '' THEN street_location END,
        cross_street := CASE WHEN trim(cross_street, ' ') <> '' THEN cross_street END,
        latitude := CASE WHEN trim(lat, ' ') <> '' THEN lat END,
        longitude := CASE WHEN trim(lon, ' ') <> '' THEN lon END
    ) END AS staged
FROM tested
