SELECT * FROM {survey_statistics}
