SELECT cells_per_degree, floor(long_dd * cells_per_degree)::INT AS cell_x,
       floor(lat_dd * cells_per_degree)::INT AS cell_y, water_year, count(*) AS n_visits,
       count(*) FILTER (total > 0) AS n_vegetated, avg(total) AS mean_total, max(total) AS max_total
FROM {located}, (VALUES (4), (32), (256)) AS zooms(cells_per_degree)
WHERE water_year IS NOT NULL
GROUP BY ALL
