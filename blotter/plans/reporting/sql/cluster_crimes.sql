-- Short crime names, and the cluster of the first keyword that each contains.
-- uses: dim_crime
WITH keywords(priority, keyword, cluster) AS (VALUES
    (1, 'Homicide', 'Homicide'), (2, 'Theft Of Identity', 'Identity Theft'), (3, 'Theft ', 'Theft'),
    (4, 'Theft,', 'Theft'), (5, 'Shoplifting', 'Theft'), (6, 'Theft-', 'Theft'),
    (7, 'Robbery', 'Robbery'), (8, 'Stolen', 'Stolen'), (9, 'Burglary', 'Burglary'),
    (10, 'Rape', 'Rape'), (11, 'Vandalism', 'Vandalism'), (12, 'Bunco', 'Bunco'),
    (13, 'Lynching', 'Lynching'), (14, 'Assault', 'Assault'), (15, 'Credit Cards, Fraud', 'Fraud'),
    (16, 'Till Tap', 'Shoplifting'), (17, 'Battery', 'Battery'), (18, 'Kidnapping', 'Kidnapping'),
    (19, 'Abortion', 'Abortion'), (20, 'Violation Of', 'Violation Of Court Order'),
    (21, 'Document Worthless', 'Document Worthless'), (22, 'Dishonest Employee', 'Employee Theft'),
    (23, 'Shots Fired', 'Shots Fired')
),
shortened AS (
    SELECT crime, crime_name
        .replace('Criminal Threats - No Weapon Displayed', 'Criminal Threats')
        .replace('Letters, Lewd  -  Telephone Calls, Lewd', 'Lewd Letters or Calls')
        .replace('Other Miscellaneous Crime', 'Other Mixed Crimes') AS crime_description
    FROM dim_crime
)
SELECT crime, crime_description,
    coalesce(arg_min(cluster, priority), crime_description) AS crime_cluster
FROM shortened LEFT JOIN keywords ON contains(crime_description, keyword)
GROUP BY crime, crime_description
