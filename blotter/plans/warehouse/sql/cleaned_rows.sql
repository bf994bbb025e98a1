-- Piece: the rows of `staged_rows` after cleaning, still with their descriptions.
SELECT * REPLACE (
    coalesce(district, 0)::SMALLINT AS district,
    nullif(abs(victim_age), 0)::SMALLINT AS victim_age,
    CASE upper(rtrim(victim_sex, ' ')) WHEN 'M' THEN 'M' WHEN 'F' THEN 'F' ELSE 'X' END
        AS victim_sex,
    coalesce(nullif(upper(rtrim(victim_ethnicity, ' ')), '-'), 'X') AS victim_ethnicity,
    if(location_type_name IS NULL, 0, coalesce(location_type, 0))::SMALLINT AS location_type,
    if(weapon_name IS NULL, 0, coalesce(weapon, 0))::SMALLINT AS weapon,
    coalesce(list_position(['AA', 'JA', 'AO', 'JO', 'IC'], upper(rtrim(status, ' '))), 6)::SMALLINT
        AS status,
    [trim(regexp_replace($title_case, ' +', ' ', 'g'), ' ') FOR text IN [rounded_street]][1]
        AS rounded_street,
    [trim(regexp_replace($title_case, ' +', ' ', 'g'), ' ') FOR text IN [cross_street]][1]
        AS cross_street,
    nullif(trim(latitude, ' '), '0')::FLOAT AS latitude,
    nullif(trim(longitude, ' '), '0')::FLOAT AS longitude
)
FROM staged_rows
