SELECT region, survey_number, species, date_label, x_position, abundance,
       sum(abundance) OVER bar - abundance AS ymin, sum(abundance) OVER bar AS ymax,
       'SAV Abundance by Species in ' || display_name AS title
FROM {bars}
WINDOW bar AS (PARTITION BY region, x_position ORDER BY layer)
