-- The versions of each report's status and crime code.
-- uses: report_states
WITH openings AS (
    SELECT * FROM report_states
    QUALIFY [status, main_crime]
        IS DISTINCT FROM lag([status, main_crime]) OVER (PARTITION BY crime_key ORDER BY step)
)
SELECT crime_key, row_number() OVER steps::INT AS version_no, status, main_crime,
    changed_at AS valid_from, lead(changed_at) OVER steps AS valid_to,
    lead(step) OVER steps IS NULL AS is_current
FROM openings
WINDOW steps AS (PARTITION BY crime_key ORDER BY step)
