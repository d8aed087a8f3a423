SELECT region, survey_number, species, date_label, x_position, relative_coverage,
       sum(relative_coverage) OVER bar - relative_coverage AS ymin, sum(relative_coverage) OVER bar AS ymax,
       'Relative SAV Coverage by Species in ' || display_name AS title
FROM {bars}
WINDOW bar AS (PARTITION BY region, x_position ORDER BY layer)
