SELECT DISTINCT region, survey_number, survey_date, strftime(survey_date, '%Y-%m-%d') AS date_label,
       dense_rank() OVER (PARTITION BY region ORDER BY survey_date NULLS LAST)::INT AS x_position
FROM {survey_statistics}
