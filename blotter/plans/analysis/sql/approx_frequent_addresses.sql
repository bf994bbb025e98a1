-- The addresses with at least a thousandth of all facts that have an address.
-- uses: build_crime_fact
SELECT district, rounded_street, count(*) AS estimated_crimes,
    sum(count(*)) OVER ()::BIGINT AS all_crimes
FROM build_crime_fact
WHERE rounded_street IS NOT NULL
GROUP BY district, rounded_street
QUALIFY estimated_crimes * 1000 >= all_crimes
