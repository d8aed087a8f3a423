SELECT region, survey_number, species,
       dense_rank() OVER (PARTITION BY region ORDER BY survey_date NULLS LAST)::INT AS x_position,
       abundance, sum(abundance) OVER bar - abundance AS ymin, sum(abundance) OVER bar AS ymax
FROM {survey_statistics}
WINDOW bar AS (PARTITION BY region, survey_date ORDER BY species DESC, survey_number NULLS LAST)
