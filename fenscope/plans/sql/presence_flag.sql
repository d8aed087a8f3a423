SELECT row_id, region, survey_number, site, (total > 0)::INT AS present FROM {visited}
