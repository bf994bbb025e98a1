-- Both extracts, stacked.
SELECT 'archive' AS extract_name, * FROM reports_archive
UNION ALL
SELECT 'recent', * FROM reports_recent
