WITH seen AS (
    SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY survey_number) AS place
    FROM {site_observations}
    WHERE abs(lat_dd) <= 90 AND abs(long_dd) <= 180),
absent AS (
    SELECT region, site, species, place + 1 AS place, survey_number AS previous_number
    FROM seen
    GROUP BY ALL
    HAVING NOT bool_or(present)),
sources AS (SELECT region, species, place + 1 AS place, lat_dd AS lat, long_dd AS lon FROM seen WHERE present)
SELECT row_id, species, region, survey_number, previous_number, site,
       min(2 * 6371000 * asin(sqrt(least(1, sin(radians(lat - lat_dd) / 2) ^ 2 + cos(radians(lat))
           * cos(radians(lat_dd)) * sin(radians(lon - long_dd) / 2) ^ 2)))) FILTER (lat IS NOT NULL) AS distance_m
FROM (FROM seen WHERE present) JOIN absent USING (region, site, species, place)
LEFT JOIN sources USING (region, species, place)
GROUP BY ALL
