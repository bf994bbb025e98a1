-- The descent codes in use, with the description of each code.
-- uses: build_crime_fact
SELECT victim_ethnicity, coalesce(description, 'Unknown') AS ethnicity_description
FROM (SELECT victim_ethnicity FROM build_crime_fact UNION SELECT 'X')
LEFT JOIN (VALUES
    ('A', 'Asian (Other)'), ('B', 'Black'), ('C', 'Chinese'), ('D', 'Cambodian'),
    ('F', 'Filipino'), ('G', 'Guamanian'), ('H', 'Hispanic/Latino/Mexican'),
    ('I', 'American Indian/Alaskan Native'), ('J', 'Japanese'), ('K', 'Korean'), ('L', 'Laotian'),
    ('N', 'Non-Hispanic/Non-Latino'), ('O', 'Other'), ('P', 'Pacific Islander'), ('S', 'Samoan'),
    ('U', 'Hawaiian'), ('V', 'Vietnamese'), ('W', 'White'), ('Z', 'Asian Indian')
) AS descriptions(victim_ethnicity, description) USING (victim_ethnicity)
