-- Runs of upserts at one address, at most 72 hours apart, that involve several reports.
-- uses: usable_updates
WITH steps AS (
    SELECT *, changed_at > lag(changed_at) OVER (
        PARTITION BY district, rounded_street ORDER BY changed_at
    ) + INTERVAL 72 HOUR AS after_pause
    FROM usable_updates
    WHERE rounded_street IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY district, rounded_street ORDER BY changed_at
    ) AS burst
    FROM steps
)
SELECT district, rounded_street, min(changed_at) AS first_at, max(changed_at) AS last_at,
    count(*) AS upserts, count(DISTINCT crime_key) AS reports
FROM numbered
GROUP BY district, rounded_street, burst
HAVING reports > 1
