-- The delete requests, carried out one by one.
-- uses: warehouse_members, fact_members
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (ORDER BY edit_id) AS step,
        dim_name || ':' || CASE
            WHEN dim_name IN ('sex', 'ethnicity') THEN old_key
            WHEN regexp_full_match(old_key, '[0-9]{1,4}') THEN old_key::INT::VARCHAR
            ELSE ''
        END AS member,
        member IN (FROM warehouse_members) AS existed
    FROM dimension_edits
    WHERE edit_kind = 'delete'
),
replay(step, outcome, referring_facts, facts_left, deleted) AS (
    SELECT 0::BIGINT, '', 0::BIGINT, count(*), []::VARCHAR[] FROM fact_members
    UNION ALL
    SELECT step,
        CASE
            WHEN member IN deleted OR NOT existed THEN 'not_found'
            WHEN dim_name = 'crime' OR referring = 0 THEN 'deleted'
            ELSE 'refused'
        END AS result,
        referring,
        facts_left - if(dim_name = 'crime', referring, 0),
        if(result = 'deleted', list_append(deleted, member), deleted)
    FROM (
        SELECT r.step, dim_name, member, existed, facts_left, deleted, count(crime_key) AS referring
        FROM replay
        JOIN requests AS r ON r.step = replay.step + 1
        LEFT JOIN fact_members ON member IN members AND members[2] NOT IN deleted
        GROUP BY ALL
    )
)
SELECT edit_id, dim_name, old_key, outcome, referring_facts, facts_left
FROM requests JOIN replay USING (step)
