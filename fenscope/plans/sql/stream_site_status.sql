SELECT region, site, row_id, visit_ts, survey_number, lat_dd, long_dd, IF(present, species, NULL) AS species,
       nullif(cover, 0) AS cover, total AS total_cover
FROM {observations} o
WHERE region IS NOT NULL AND site IS NOT NULL AND visit_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region, site ORDER BY visit_ts DESC, row_id DESC, present DESC, o.cover DESC, species_ord) = 1
