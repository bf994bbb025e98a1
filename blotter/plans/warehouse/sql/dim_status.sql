-- The statuses in use, with the outcome and person type of each.
-- uses: build_crime_fact
SELECT status::SMALLINT AS status, status_name, person_type
FROM (VALUES
    (1, 'Arrest', 'Adult'), (2, 'Arrest', 'Juvenile'), (3, 'No Arrest', 'Adult'),
    (4, 'No Arrest', 'Juvenile'), (5, 'Investigation', NULL), (6, 'Unknown', NULL)
) AS statuses(status, status_name, person_type)
WHERE status = 6 OR status IN (SELECT status FROM build_crime_fact)
