-- Each usable update once: cleaned upserts with their descriptions, and withdrawals.
WITH source AS (SELECT DISTINCT * FROM report_updates),
staged_rows AS (
    SELECT update_id, changed_at, delivered_on, change_kind, staged.*
    FROM $checked_rows
    WHERE change_kind = 'upsert' AND defect IS NULL
)
SELECT * FROM $cleaned_rows
UNION ALL BY NAME
SELECT update_id, changed_at, delivered_on, change_kind, try_cast(dr_no AS BIGINT) AS crime_key
FROM source
WHERE change_kind = 'withdraw' AND regexp_full_match(dr_no, ' *[0-9]{1,18} *')
