-- The good records of the CSV files.
-- uses: csv_records
SELECT * EXCLUDE (is_good) FROM csv_records WHERE is_good
