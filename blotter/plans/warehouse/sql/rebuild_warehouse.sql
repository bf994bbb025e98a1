-- The rows and keys of the eight published tables.
-- uses: build_crime_fact, dim_crime, dim_status, dim_district, dim_location_type
-- uses: dim_ethnicity, dim_sex, dim_weapon
SELECT table_name, row_count, row_count AS distinct_keys, used_keys,
    least(row_count, 1) AS load_times
FROM (
    SELECT
        unnest([
            'crime.crimes_fact', 'crime.crimes_dim', 'crime.investigation_status',
            'location.district', 'location.location_type', 'victim.ethnicity', 'victim.sex',
            'weapon.weapon'
        ]) AS table_name,
        unnest([
            count(*), (SELECT count(*) FROM dim_crime), (SELECT count(*) FROM dim_status),
            (SELECT count(*) FROM dim_district), (SELECT count(*) FROM dim_location_type),
            (SELECT count(*) FROM dim_ethnicity), (SELECT count(*) FROM dim_sex),
            (SELECT count(*) FROM dim_weapon)
        ]) AS row_count,
        unnest([
            count(*), count(DISTINCT main_crime), count(DISTINCT status), count(DISTINCT district),
            count(DISTINCT location_type), count(DISTINCT victim_ethnicity),
            count(DISTINCT victim_sex), count(DISTINCT weapon)
        ]) AS used_keys
    FROM build_crime_fact
)
