SELECT DISTINCT row_id, region, survey_number, site, visit_date, display_date FROM {labelled_observations}
