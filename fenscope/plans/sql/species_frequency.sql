SELECT * EXCLUDE (abundance, relative_coverage) FROM {survey_statistics}
