-- The district numbers that lie in exactly one block, with that block's area and bureau.
-- uses: district_block_ranges
SELECT district::SMALLINT AS district, min(area) AS area, min(bureau) AS bureau
FROM range(1, 10000) AS numbers(district)
JOIN district_block_ranges ON district BETWEEN block_start AND block_end
GROUP BY district
HAVING count(*) = 1
