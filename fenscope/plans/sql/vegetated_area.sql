WITH rings AS (
    SELECT outline_name, abs(sum((lon_end - lon) * (lat_end + lat))) / 2
               * IF(ring_id = min(ring_id) OVER (PARTITION BY outline_name, feature_id), 1, -1) AS area,
           min(lat) AS south, max(lat) AS north
    FROM {ring_edges}
    GROUP BY outline_name, feature_id, ring_id),
areas AS (
    SELECT outline_name, sum(area) * 111195 ^ 2 * cos(radians((min(south) + max(north)) / 2)) / 10000 AS area_ha
    FROM rings
    GROUP BY ALL)
SELECT region, survey_number, area_ha,
       count(DISTINCT site) FILTER (total > 0) / count(DISTINCT site) AS vegetated_share,
       area_ha * vegetated_share AS vegetated_ha
FROM {visited} JOIN {current_entries} USING (region) JOIN areas USING (outline_name)
WHERE site IS NOT NULL AND survey_number IS NOT NULL
GROUP BY region, survey_number, area_ha
