-- Report numbers that repeat or cannot be read.
-- uses: raw_reports
SELECT CASE WHEN regexp_full_match(dr_no, ' *[0-9]{1,18} *') THEN dr_no::BIGINT END AS crime_key,
    count(*) FILTER (extract_name = 'archive') AS archive_rows,
    count(*) FILTER (extract_name = 'recent') AS recent_rows,
    count(DISTINCT content) AS versions
FROM (
    SELECT extract_name, dr_no, [*COLUMNS(* EXCLUDE (extract_name, dr_no))] AS content
    FROM raw_reports
)
GROUP BY crime_key
HAVING crime_key IS NULL OR count(*) > 1
