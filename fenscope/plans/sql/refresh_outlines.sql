WITH rebuilt AS (FROM {build_outlines}),
old AS (SELECT outline_name, count(*) AS n FROM outline_points GROUP BY ALL),
store AS (SELECT *, true AS is_new FROM rebuilt
          UNION ALL SELECT *, false FROM outline_points ANTI JOIN rebuilt USING (outline_name))
SELECT outline_name, CASE WHEN NOT is_new THEN 'kept' WHEN n > 0 THEN 'replaced' ELSE 'added' END AS outcome,
       coalesce(n, 0) AS old_vertices, count(*) AS n_vertices,
       min(lon) AS lon_min, max(lon) AS lon_max, min(lat) AS lat_min, max(lat) AS lat_max
FROM store LEFT JOIN old USING (outline_name)
GROUP BY ALL
