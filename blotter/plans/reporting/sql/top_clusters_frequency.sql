-- The top clusters' shares of crimes.
-- uses: top_clusters
SELECT * EXCLUDE (arrests, arrests_share) FROM top_clusters
