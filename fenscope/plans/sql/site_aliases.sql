WITH RECURSIVE sites AS (
    SELECT region, site, median(lat_dd) AS lat, median(long_dd) AS lon, min(row_id) AS id
    FROM {located}
    WHERE region IS NOT NULL AND site IS NOT NULL AND NOT (lat_dd = 0 AND long_dd = 0)
    GROUP BY ALL),
links AS (
    SELECT a.id, b.id AS other
    FROM sites a JOIN sites b USING (region)
    WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) <= 30),
reached AS (
    FROM links UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id)
SELECT a.region, a.site, arg_min(b.site, b.id) AS station, count(*) AS n_names
FROM reached JOIN sites a ON a.id = reached.id JOIN sites b ON b.id = reached.other
GROUP BY ALL
