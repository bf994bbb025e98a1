-- Reports that state another area than their district's.
-- uses: stage_reports, import_district_lookup
SELECT district, s.area_code AS stated_area, l.area_code AS listed_area, count(*) AS reports,
    min(report_date) AS first_date, max(report_date) AS last_date,
    count(*) / sum(count(*)) OVER (PARTITION BY district) AS district_share
FROM stage_reports AS s JOIN import_district_lookup AS l USING (district)
WHERE s.area_code IS NOT NULL AND l.area_code IS NOT NULL
GROUP BY district, s.area_code, l.area_code
QUALIFY stated_area <> listed_area
