-- Piece: each `node` of the symmetric table `links(node, other)` with the smallest node it reaches.
WITH RECURSIVE reach(node, reached) AS (
    SELECT node, node FROM links GROUP BY node HAVING node <= min(other)
    UNION
    SELECT other, reached FROM reach JOIN links USING (node) WHERE other > reached
)
SELECT node, min(reached) AS component FROM reach GROUP BY node
