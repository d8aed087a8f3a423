WITH checked AS (
    SELECT row_id, region,
           region IS NULL OR site IS NULL OR survey_number IS NULL OR visit_ts IS NULL AS missing_key,
           region IS NOT NULL AND region NOT IN (SELECT region FROM {current_entries}) AS unknown_region,
           lat_dd IS NULL OR long_dd IS NULL AS no_position,
           abs(lat_dd) > 90 OR abs(long_dd) > 180 OR (lat_dd = 0 AND long_dd = 0) AS bad_position,
           list_min(scores) < 0 OR list_max(scores) > 3 AS score_range,
           contains(lower(sav_status), 'not visited')
               AND (list_min(scores) <> 0 OR list_max(scores) <> 0) AS scored_unvisited
    FROM (SELECT *, [chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton,
                     vallisneria, utricularia] AS scores
          FROM site_visits))
SELECT row_id, rule_name, region
FROM checked UNPIVOT (broken FOR rule_name IN (
    missing_key, unknown_region, no_position, bad_position, score_range, scored_unvisited))
WHERE broken
