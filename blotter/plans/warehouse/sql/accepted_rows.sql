-- Piece: the staged reports of the raw rows in `source`, without copies and conflicting keys.
SELECT * FROM (SELECT DISTINCT staged.* FROM $checked_rows WHERE defect IS NULL)
QUALIFY count(*) OVER (PARTITION BY crime_key) = 1
