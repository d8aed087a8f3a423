SELECT DISTINCT region, cell_name FROM {tidy_survey}
