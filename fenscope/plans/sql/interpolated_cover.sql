WITH nodes AS (
    SELECT region, survey_number, total,
           (round(long_dd / 0.002) + east)::INT AS node_x, (round(lat_dd / 0.002) + north)::INT AS node_y,
           2 * 6371000 * asin(sqrt(sin(radians(node_y * 0.002 - lat_dd) / 2) ^ 2 + cos(radians(lat_dd))
               * cos(radians(node_y * 0.002)) * sin(radians(node_x * 0.002 - long_dd) / 2) ^ 2)) AS metres
    FROM {visited}, range(-14, 15) AS columns(east), range(-3, 4) AS lines(north)
    WHERE region IS NOT NULL AND survey_number IS NOT NULL AND abs(lat_dd) <= 80 AND abs(long_dd) <= 179)
SELECT region, survey_number, node_x, node_y, count(*) AS n_points,
       sum(total / greatest(metres, 1) ^ 2) / sum(1 / greatest(metres, 1) ^ 2) AS cover
FROM nodes
WHERE metres <= 500
GROUP BY ALL
