-- The district list with its types.
SELECT repdist::SMALLINT AS district,
    CASE WHEN regexp_full_match(prec, ' *[0-9]{1,4} *') THEN prec::SMALLINT END AS area_code,
    CASE WHEN trim(bureau, ' ') <> '' THEN bureau END AS bureau,
    CASE WHEN regexp_full_match(shape_area, ' *[0-9]+(\.[0-9]+)? *')
        THEN shape_area::FLOAT END AS shape_area,
    CASE WHEN regexp_full_match(shape_length, ' *[0-9]+(\.[0-9]+)? *')
        THEN shape_length::FLOAT END AS shape_length
FROM reporting_districts
