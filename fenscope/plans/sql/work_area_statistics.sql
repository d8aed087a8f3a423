SELECT * FROM {survey_statistics} WHERE region = {busiest_region}
