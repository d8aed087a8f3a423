SELECT row_id, region, survey_number, site, lat_dd, long_dd FROM {visited} WHERE lat_dd IS NOT NULL
