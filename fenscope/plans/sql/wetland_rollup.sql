SELECT CASE grouping(wetland, region) WHEN 0 THEN 'region' WHEN 1 THEN 'wetland' ELSE 'all' END AS grain,
       wetland, region, water_year, species, count(*) AS n_visits, count(*) FILTER (present) AS n_present,
       n_present / n_visits AS frequency, coalesce(sum(cover), 0) / 3 / n_visits * 100 AS relative_coverage
FROM {observations}
WHERE region IS NOT NULL AND water_year IS NOT NULL
GROUP BY water_year, species, ROLLUP (wetland, region)
