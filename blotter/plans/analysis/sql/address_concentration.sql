-- The fewest addresses that hold a quarter and a half of the crimes.
-- uses: crime_star
WITH addresses AS (
    SELECT report_year, violent, count(*) AS n, sum(count(*)) OVER crimes AS total,
        sum(count(*)) OVER (crimes ORDER BY count(*) DESC ROWS UNBOUNDED PRECEDING) - n
            AS held_before
    FROM crime_star
    WHERE rounded_street IS NOT NULL
    GROUP BY report_year, violent, district, rounded_street
    WINDOW crimes AS (PARTITION BY report_year, violent)
)
SELECT report_year, violent, sum(n)::BIGINT AS crimes, count(*) AS addresses,
    count(*) FILTER (held_before * 4 < total) AS addresses_for_quarter,
    count(*) FILTER (held_before * 2 < total) AS addresses_for_half,
    max(n) / sum(n) AS top_address_share
FROM addresses
GROUP BY ALL
