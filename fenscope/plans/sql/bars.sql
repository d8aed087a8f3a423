-- Statistics of listed regions with their bar and their place in its stack.
SELECT *, strftime(survey_date, '%Y-%m-%d') AS date_label,
       dense_rank() OVER (PARTITION BY region ORDER BY survey_date NULLS LAST)::INT AS x_position,
       row_number() OVER (PARTITION BY region ORDER BY species DESC, survey_number NULLS LAST) AS layer
FROM {abundance_and_frequency} JOIN {current_entries} USING (region)
