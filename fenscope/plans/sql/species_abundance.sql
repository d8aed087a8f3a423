SELECT region, survey_number, species, abundance FROM {survey_statistics}
