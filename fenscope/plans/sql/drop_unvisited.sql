SELECT row_id, region, survey_number, site, sav_status FROM {visited}
