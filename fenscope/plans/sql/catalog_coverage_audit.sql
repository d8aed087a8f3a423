WITH counted AS (
    SELECT region, (SELECT count(*) FROM {visited} v WHERE v.region = r.region) AS n_visits,
           (SELECT count(*) FROM region_catalog c WHERE c.region = r.region) AS n_entries, outline_name,
           (SELECT count(*) FROM outline_points p WHERE p.outline_name = e.outline_name) AS n_vertices
    FROM (SELECT region FROM site_visits UNION SELECT region FROM region_catalog) r
    LEFT JOIN {current_entries} e USING (region)
    WHERE region IS NOT NULL)
SELECT *, CASE WHEN n_entries = 0 THEN 'not_listed' WHEN n_visits = 0 THEN 'no_visits'
               WHEN n_vertices = 0 THEN 'no_outline' ELSE 'ok' END AS finding
FROM counted
