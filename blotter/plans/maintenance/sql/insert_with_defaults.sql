-- Each insert statement after defaults, with its outcome.
-- uses: build_crime_fact, dim_crime, dim_status, dim_district, dim_location_type
-- uses: dim_ethnicity, dim_sex, dim_weapon
WITH filled AS (
    SELECT insert_id,
        if('crime_key' IN named_columns, crime_key, NULL) AS crime_key,
        if('report_date' IN named_columns, report_date, NULL) AS report_date,
        if('district' IN named_columns, district, 0) AS district,
        if('main_crime' IN named_columns, main_crime, NULL) AS main_crime,
        if('victim_age' IN named_columns, victim_age, NULL) AS victim_age,
        if('victim_sex' IN named_columns, victim_sex, 'X') AS victim_sex,
        if('victim_ethnicity' IN named_columns, victim_ethnicity, 'X') AS victim_ethnicity,
        if('location_type' IN named_columns, location_type, 0) AS location_type,
        if('weapon' IN named_columns, weapon, 0) AS weapon,
        if('status' IN named_columns, status, 6) AS status,
        if('rounded_street' IN named_columns, rounded_street, NULL) AS rounded_street,
        if('cross_street' IN named_columns, cross_street, NULL) AS cross_street,
        if('latitude' IN named_columns, latitude, NULL) AS latitude,
        if('longitude' IN named_columns, longitude, NULL) AS longitude
    FROM fact_inserts
),
checked AS (
    SELECT *, CASE
        WHEN crime_key IS NULL OR report_date IS NULL OR main_crime IS NULL OR district IS NULL
            OR victim_sex IS NULL OR victim_ethnicity IS NULL OR location_type IS NULL
            OR weapon IS NULL OR status IS NULL
            THEN 'null_required'
        WHEN main_crime NOT IN (SELECT crime FROM dim_crime)
            OR district NOT IN (SELECT district FROM dim_district)
            OR victim_sex NOT IN (SELECT victim_sex FROM dim_sex)
            OR victim_ethnicity NOT IN (SELECT victim_ethnicity FROM dim_ethnicity)
            OR location_type NOT IN (SELECT location_type FROM dim_location_type)
            OR weapon NOT IN (SELECT weapon FROM dim_weapon)
            OR status NOT IN (SELECT status FROM dim_status)
            THEN 'unknown_member'
        WHEN crime_key IN (SELECT crime_key FROM build_crime_fact) THEN 'duplicate_key'
    END AS refusal
    FROM filled
)
SELECT insert_id,
    coalesce(refusal, if(
        insert_id = min(insert_id) OVER (PARTITION BY crime_key, refusal),
        'inserted', 'duplicate_key'
    )) AS outcome,
    * EXCLUDE (insert_id, refusal)
FROM checked
