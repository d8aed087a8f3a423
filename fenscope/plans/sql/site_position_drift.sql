SELECT row_id, region, site, usual_lat, usual_lon,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(lat_dd - usual_lat) / 2) ^ 2
           + cos(radians(lat_dd)) * cos(radians(usual_lat)) * sin(radians(long_dd - usual_lon) / 2) ^ 2))) AS distance_m
FROM (SELECT *, median(lat_dd) OVER (PARTITION BY region, site) AS usual_lat,
             median(long_dd) OVER (PARTITION BY region, site) AS usual_lon
      FROM {located}
      WHERE region IS NOT NULL AND site IS NOT NULL)
WHERE distance_m > 100
