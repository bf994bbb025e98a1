-- The facts' keys after carrying out the rekey requests one by one.
-- uses: warehouse_members, fact_members
WITH RECURSIVE requests AS (
    SELECT row_number() OVER (ORDER BY edit_id) AS step,
        [
            dim_name || ':' || coalesce(try_cast(key AS INT)::VARCHAR, key)
            FOR key IN [old_key, new_key]
        ] AS move
    FROM dimension_edits
    WHERE edit_kind = 'rekey' AND regexp_full_match(
        old_key || '>' || new_key,
        if(dim_name IN ('sex', 'ethnicity'), '[A-Z]>[A-Z]', '[0-9]{1,4}>[0-9]{1,4}')
    )
),
replay(step, first_keys, keys) AS (
    SELECT 0::BIGINT, list(member), list(member) FROM warehouse_members
    UNION ALL
    SELECT r.step, first_keys,
        if(move[2] IN keys, keys, [if(key = move[1], move[2], key) FOR key IN keys])
    FROM replay JOIN requests AS r ON r.step = replay.step + 1
),
final_keys AS (
    SELECT unnest(first_keys) AS member, unnest(keys) AS final_member
    FROM replay WHERE step = (SELECT count(*) FROM requests)
),
moved AS (
    SELECT crime_key, bool_or(member <> final_member) AS changed,
        list(final_member[strpos(final_member, ':') + 1:] ORDER BY place) AS keys
    FROM (SELECT crime_key, unnest(members) AS member, unnest(range(7)) AS place FROM fact_members)
    JOIN final_keys USING (member)
    GROUP BY crime_key
)
SELECT crime_key, keys[1]::SMALLINT AS district, keys[2]::SMALLINT AS main_crime,
    keys[3] AS victim_sex, keys[4] AS victim_ethnicity, keys[5]::SMALLINT AS location_type,
    keys[6]::SMALLINT AS weapon, keys[7]::SMALLINT AS status, changed
FROM moved
