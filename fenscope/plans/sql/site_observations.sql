-- Observations that name their region, site and survey.
SELECT * FROM {observations}
WHERE region IS NOT NULL AND site IS NOT NULL AND survey_number IS NOT NULL
