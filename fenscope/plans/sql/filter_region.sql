SELECT row_id, region, survey_number, site FROM {visited} WHERE region = {busiest_region}
