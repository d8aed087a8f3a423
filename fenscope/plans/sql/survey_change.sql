SELECT region, survey_number, species, frequency, lag(survey_number) OVER series AS previous_number,
       lag(frequency) OVER series AS previous_frequency, frequency - previous_frequency AS frequency_change,
       sum(n_present) OVER series / sum(n_visits) OVER series AS trailing_frequency
FROM {survey_statistics}
WHERE survey_number IS NOT NULL
WINDOW series AS (PARTITION BY region, species ORDER BY survey_number ROWS 3 PRECEDING)
