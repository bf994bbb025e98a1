-- Monthly violent and firearm crimes per area, with trailing-year figures.
-- uses: crime_star
WITH grid AS (
    SELECT area, unnest(months)::DATE AS month_start
    FROM (SELECT DISTINCT area FROM crime_star), (
        SELECT generate_series(
            date_trunc('month', min(report_date)), max(report_date), INTERVAL 1 MONTH
        )
        FROM crime_star
    ) AS span(months)
),
monthly AS (
    SELECT g.area, month_start, count(*) FILTER (violent = 'Violent') AS violent_crimes,
        count(*) FILTER (violent = 'Violent' AND weapon_type = 'Firearm') AS firearm_crimes
    FROM grid AS g
    LEFT JOIN crime_star AS s
        ON s.area IS NOT DISTINCT FROM g.area AND date_trunc('month', report_date) = month_start
    GROUP BY ALL
)
SELECT *, sum(violent_crimes) OVER last_year::BIGINT AS trailing_violent,
    sum(firearm_crimes) OVER last_year / nullif(trailing_violent, 0) AS trailing_firearm_share
FROM monthly
WINDOW last_year AS (PARTITION BY area ORDER BY month_start ROWS 11 PRECEDING)
