-- Every record of the CSV files: whether it is good, and if so its twenty fields.
WITH lines AS (
    SELECT file_name, line_text,
        regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*)?,){20}') AS is_good
    FROM extract_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
parsed AS (
    SELECT file_name, is_good,
        CASE WHEN is_good THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] END AS f
    FROM lines
)
SELECT file_name, is_good,
    f[1] AS dr_no, f[2] AS date_rptd, f[3] AS area, f[4] AS area_name, f[5] AS rpt_dist_no,
    f[6] AS crm_cd, f[7] AS crm_cd_desc, f[8] AS vict_age, f[9] AS vict_sex, f[10] AS vict_descent,
    f[11] AS premis_cd, f[12] AS premis_desc, f[13] AS weapon_used_cd, f[14] AS weapon_desc,
    f[15] AS status_cd, f[16] AS status_desc, f[17] AS street_location, f[18] AS cross_street,
    f[19] AS lat, f[20] AS lon
FROM parsed
