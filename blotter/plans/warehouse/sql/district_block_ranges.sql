-- The block of each area and bureau, with the unlisted districts in it.
-- uses: listed_districts, stage_reports
WITH blocks AS (
    SELECT area, bureau, count(*) AS known_districts,
        min(district) AS first_known, max(district) AS last_known,
        (first_known // 100 * 100)::SMALLINT AS block_start,
        (last_known // 100 * 100 + 99)::SMALLINT AS block_end
    FROM listed_districts
    GROUP BY area, bureau
),
unlisted AS (
    SELECT district FROM stage_reports ANTI JOIN listed_districts USING (district)
    WHERE district <> 0
)
SELECT blocks.*, count(DISTINCT district) AS missing_districts, count(district) AS missing_reports
FROM blocks LEFT JOIN unlisted ON district BETWEEN block_start AND block_end
GROUP BY ALL
