SELECT region, survey_number, species, frequency, presence_frequency FROM {abundance_and_frequency}
