SELECT row_id, region, min(sqrt((ax + t * dx) ^ 2 + (ay + t * dy) ^ 2)) AS distance_m, total AS total_cover
FROM (SELECT row_id, region, total, 111195 * cos(radians(lat_dd)) AS east,
             (lon - long_dd) * east AS ax, (lat - lat_dd) * 111195 AS ay,
             (lon_end - lon) * east AS dx, (lat_end - lat) * 111195 AS dy,
             IF(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))) AS t
      FROM {located} JOIN {current_entries} USING (region) JOIN {ring_edges} USING (outline_name))
GROUP BY row_id, region, total
