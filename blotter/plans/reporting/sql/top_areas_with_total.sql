-- Each saved selection's top areas, and its total over all areas.
-- uses: selected_crimes
SELECT selection_id, false AS is_total, area,
    dense_rank() OVER (PARTITION BY selection_id ORDER BY count(*) DESC)::INT AS area_rank,
    count(*) AS crimes
FROM selected_crimes
WHERE in_range AND in_clusters
GROUP BY selection_id, top_n_areas, area
QUALIFY area_rank <= top_n_areas
UNION ALL
SELECT selection_id, true, NULL, NULL, count(*)
FROM selected_crimes
WHERE in_range AND in_clusters
GROUP BY selection_id
