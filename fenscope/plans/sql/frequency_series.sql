SELECT region, survey_number, species, date_label, x_position, frequency,
       sum(frequency) OVER bar - frequency AS ymin, sum(frequency) OVER bar AS ymax,
       'SAV Frequency by Species in ' || display_name AS title
FROM {bars}
WINDOW bar AS (PARTITION BY region, x_position ORDER BY layer)
