-- Each cluster, marked by the list of violent clusters, with its codes and crimes.
-- uses: cluster_crimes, refresh_report_model
SELECT crime_cluster,
    if(lower(crime_cluster) IN [lower(name) FOR name IN [
        'Homicide', 'Rape', 'Assault', 'Shots Fired', 'Purse Snatching', 'Lynching',
        'Resisting Arrest', 'Battery', 'Bomb Scare', 'Lascivious act with child',
        'Crm Agnst Chld (13 Or Under) (14-15 & Susp 10 Yrs Older)',
        'Human Trafficking - Commercial Sex Acts', 'Human Trafficking - Involuntary Servitude',
        'Beastiality, Crime Against Nature Sexual Asslt With Anim', 'Kidnapping', 'Child Stealing',
        'Manslaughter, Negligent'
    ]], 'Violent', 'Non Violent') AS violent,
    count(DISTINCT crime) AS crime_codes,
    nullif(count(crime_key), 0) AS crimes
FROM cluster_crimes LEFT JOIN refresh_report_model ON main_crime = crime
GROUP BY crime_cluster
