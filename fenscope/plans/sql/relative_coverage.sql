SELECT region, survey_number, species, relative_coverage FROM {survey_statistics}
