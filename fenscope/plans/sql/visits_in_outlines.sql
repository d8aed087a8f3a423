WITH points AS (FROM {visited} WHERE lat_dd IS NOT NULL AND long_dd IS NOT NULL),
inside AS (
    SELECT row_id, outline_name
    FROM points JOIN {ring_edges} ON lat_dd >= least(lat, lat_end) AND lat_dd < greatest(lat, lat_end)
    WHERE long_dd < lon + (lat_dd - lat) / (lat_end - lat) * (lon_end - lon)
    GROUP BY ALL
    HAVING count(*) % 2 = 1)
SELECT row_id, inside.outline_name, region, coalesce(inside.outline_name = own.outline_name, false) AS is_own
FROM points LEFT JOIN inside USING (row_id) LEFT JOIN {current_entries} own USING (region)
