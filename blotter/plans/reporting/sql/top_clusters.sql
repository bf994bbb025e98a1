-- Each saved selection's top clusters and their total, as fractions of all clusters.
-- uses: selected_crimes
WITH details AS (
    SELECT selection_id, false AS is_total, crime_cluster,
        rank() OVER (PARTITION BY selection_id ORDER BY count(*) DESC)::INT AS cluster_rank,
        count(*) AS crimes, nullif(count(*) FILTER (status IN (1, 2)), 0) AS arrests
    FROM selected_crimes
    WHERE in_range AND in_clusters
    GROUP BY selection_id, top_n_crimes, crime_cluster
    QUALIFY cluster_rank <= top_n_crimes
),
shown AS (
    FROM details
    UNION ALL
    SELECT selection_id, true, NULL, NULL, sum(crimes)::BIGINT, sum(arrests)::BIGINT
    FROM details
    GROUP BY selection_id
),
all_clusters AS (
    SELECT selection_id, count(*) AS all_crimes, count(*) FILTER (status IN (1, 2)) AS all_arrests
    FROM selected_crimes
    WHERE in_range
    GROUP BY selection_id
)
SELECT shown.*, crimes / all_crimes AS frequency, arrests / all_arrests AS arrests_share
FROM shown JOIN all_clusters USING (selection_id)
