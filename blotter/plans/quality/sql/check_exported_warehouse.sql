-- Every constraint of an exported warehouse, with the number of rows that break it.
WITH layout(dim_name, table_name, key_name, fact_column, label_name) AS (
    VALUES ('crime', 'crime.crimes_dim', 'crime', 'main_crime', 'crime_name'),
        ('status', 'crime.investigation_status', 'status', 'status', 'status_name'),
        ('district', 'location.district', 'district', 'district', NULL),
        ('location_type', 'location.location_type', 'location_type', 'location_type',
            'loc_type_description'),
        ('ethnicity', 'victim.ethnicity', 'victim_ethnicity', 'victim_ethnicity',
            'ethnicity_description'),
        ('sex', 'victim.sex', 'victim_sex', 'victim_sex', 'sex_description'),
        ('weapon', 'weapon.weapon', 'weapon', 'weapon', 'weapon_description')
),
members AS (
    SELECT dim_name, label, count(*) OVER (PARTITION BY dim_name, member) AS repeats, member
    FROM (
        SELECT *, if(dim_name IN ('sex', 'ethnicity'), letter_key, number_key::VARCHAR) AS member
        FROM stored_members
    )
),
required AS (SELECT fact_column FROM layout UNION ALL VALUES ('crime_key'), ('report_date')),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_facts)
    UNPIVOT INCLUDE NULLS (cell FOR fact_column IN (COLUMNS(*)))
)
SELECT 'crime.crimes_fact' AS table_name, 'primary_key' AS rule, 'crime_key' AS column_name,
    count(*) AS rows
FROM (FROM stored_facts QUALIFY crime_key IS NULL OR count(*) OVER (PARTITION BY crime_key) > 1)
UNION ALL
SELECT 'crime.crimes_fact', 'not_null', fact_column,
    (SELECT count(*) FROM cells WHERE cells.fact_column = required.fact_column AND cell IS NULL)
FROM required
UNION ALL
SELECT 'crime.crimes_fact', 'foreign_key', fact_column, count(orphans.dim_name)
FROM layout
LEFT JOIN (
    SELECT dim_name, fact_column FROM cells JOIN layout AS own USING (fact_column)
    WHERE NOT EXISTS (FROM members WHERE members.dim_name = own.dim_name AND member = cell)
) AS orphans USING (fact_column)
GROUP BY fact_column
UNION ALL
SELECT table_name, 'primary_key', key_name, count(repeats) FILTER (member IS NULL OR repeats > 1)
FROM layout LEFT JOIN members USING (dim_name)
GROUP BY ALL
UNION ALL
SELECT table_name, 'not_null', label_name, count(member) FILTER (label IS NULL)
FROM layout LEFT JOIN members USING (dim_name)
WHERE label_name IS NOT NULL
GROUP BY ALL
