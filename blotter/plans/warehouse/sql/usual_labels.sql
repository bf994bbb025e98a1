-- Piece: for each `code` in `described`, its commonest `label` in title case.
SELECT code, title AS label
FROM (SELECT code, [$title_case FOR text IN [label]][1] AS title FROM described)
WHERE code IS NOT NULL AND title IS NOT NULL
GROUP BY code, title
QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, title) = 1
