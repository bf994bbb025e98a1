-- The facts of the new download, marked by the load that last wrote them.
-- uses: build_crime_fact, refreshed_fact
SELECT *, 1 AS load_no FROM (FROM refreshed_fact INTERSECT FROM build_crime_fact)
UNION ALL
SELECT *, 2 FROM (FROM refreshed_fact EXCEPT FROM build_crime_fact)
