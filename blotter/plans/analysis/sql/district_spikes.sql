-- Days on which a district exceeds its previous 28 days by three standard deviations.
-- uses: refresh_report_model
WITH daily AS (
    SELECT district, report_date, count(*) AS crimes FROM refresh_report_model
    WHERE district <> 0
    GROUP BY ALL
),
compared AS (
    SELECT own.*, coalesce(sum(other.crimes), 0) AS total,
        28 * coalesce(sum(other.crimes * other.crimes), 0) - total * total AS spread
    FROM daily AS own
    LEFT JOIN daily AS other
        ON other.district = own.district AND own.report_date - other.report_date BETWEEN 1 AND 28
    WHERE own.crimes >= 3
        AND own.report_date >= (SELECT min(report_date) + 28 FROM refresh_report_model)
    GROUP BY own.district, own.report_date, own.crimes
)
SELECT district, report_date, crimes,
    total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_stddev
FROM compared
WHERE (28 * crimes - total) * abs(28 * crimes - total) > 9 * spread
