-- The sex codes in use, with the description of each code.
-- uses: build_crime_fact
SELECT * FROM (VALUES ('M', 'Male'), ('F', 'Female'), ('X', 'Unknown'))
    AS sexes(victim_sex, sex_description)
WHERE victim_sex = 'X' OR victim_sex IN (SELECT victim_sex FROM build_crime_fact)
