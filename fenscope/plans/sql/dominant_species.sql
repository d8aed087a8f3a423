SELECT region, site, display_date, row_id, species, cover, sum(cover) OVER site_month AS total_cover,
       survey_number, visit_date, water_year, season, cell, lat, lon, x, y
FROM {labelled_observations}
WHERE present
WINDOW site_month AS (PARTITION BY region, site, display_date)
QUALIFY row_number() OVER (site_month ORDER BY cover DESC, species_ord, row_id) = 1
