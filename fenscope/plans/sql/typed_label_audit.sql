SELECT * FROM (
    SELECT row_id, region, unnest(['water_year', 'wetland', 'cell']) AS column_name,
           unnest([water_year::VARCHAR, wetland, cell]) AS typed,
           unnest([year(visit_date + INTERVAL 8 MONTH)::VARCHAR, region[:cut - 1], region[cut + 1:]]) AS expected
    FROM (SELECT *, nullif(strpos(region, '_'), 0) AS cut FROM {visited}))
WHERE expected IS NOT NULL AND typed IS DISTINCT FROM expected
