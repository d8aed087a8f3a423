SELECT DISTINCT region, survey_number, display_date FROM {weakest_species}
