-- Street names chained by single edits, found by comparing all names of a district.
-- uses: build_crime_fact
WITH names AS (
    SELECT district, regexp_replace(street, '^[0-9]+ ', '') AS street_name, count(*) AS uses
    FROM (SELECT district, unnest([rounded_street, cross_street]) AS street FROM build_crime_fact)
    WHERE district <> 0 AND street IS NOT NULL
    GROUP BY ALL
),
nodes AS (
    SELECT *, district || ':' || street_name AS node,
        regexp_replace(street_name, '[^0-9]', '', 'g') AS digits
    FROM names
),
pairs AS (
    SELECT a.node, b.node AS other
    FROM nodes AS a JOIN nodes AS b USING (district, digits)
    WHERE length(a.node) - length(b.node) IN (0, 1) AND list_bool_or([
        a.node[:i - 1] = b.node[:i - 1]
            AND a.node[i + 1:] = b.node[i + 1 - length(a.node) + length(b.node):]
        FOR i IN range(1, length(a.node) + 1)
    ])
),
links AS (FROM pairs UNION SELECT other, node FROM pairs)
SELECT district, street_name, uses,
    first(street_name) OVER (spellings ORDER BY uses DESC, street_name) AS proposed_name,
    count(*) OVER spellings AS group_names
FROM nodes JOIN $components USING (node)
WINDOW spellings AS (PARTITION BY component)
QUALIFY group_names > 1
