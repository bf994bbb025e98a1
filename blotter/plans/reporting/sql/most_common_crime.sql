-- The most frequent crime per area, sex and age group. Two assaults share one caption.
-- uses: crime_star
SELECT area, victim_sex, victim_age_group,
    if(upper(crime_description) IN (
        'INTIMATE PARTNER - SIMPLE ASSAULT', 'INTIMATE PARTNER - AGGRAVATED ASSAULT'
    ), 'Intimate Partner - Assault', upper(crime_description)) AS most_common_crime,
    count(*) AS top_crimes,
    sum(count(*)) OVER victims::BIGINT AS crimes
FROM crime_star
GROUP BY area, victim_sex, victim_age_group, crime_description
WINDOW victims AS (PARTITION BY area, victim_sex, victim_age_group)
QUALIFY row_number() OVER (victims ORDER BY count(*) DESC, upper(crime_description)) = 1
