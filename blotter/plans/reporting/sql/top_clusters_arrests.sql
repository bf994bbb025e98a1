-- The top clusters' shares of arrests.
-- uses: top_clusters
SELECT * EXCLUDE (crimes, frequency) FROM top_clusters
