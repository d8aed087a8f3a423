WITH segments AS (
    SELECT *, lead(lon) OVER ring AS lon_end, lead(lat) OVER ring AS lat_end,
           1 / cos(radians((min(lat) OVER outline + max(lat) OVER outline) / 2)) AS aspect
    FROM outline_points
    WINDOW ring AS (PARTITION BY outline_name, feature_id, ring_id ORDER BY vertex_seq),
           outline AS (PARTITION BY outline_name))
SELECT region, display_date, feature_id, ring_id, vertex_seq, lon, lat, lon_end, lat_end, aspect
FROM (SELECT DISTINCT region, display_date FROM {labelled_observations} WHERE present)
JOIN {current_entries} USING (region)
JOIN segments USING (outline_name)
WHERE lon_end IS NOT NULL
