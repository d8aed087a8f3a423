SELECT row_id, species, species_ord, cover, region, site, cell, survey_number, water_year, season,
       lat_dd AS lat, long_dd AS lon, visit_date, year(visit_date)::INT AS visit_year,
       month(visit_date)::INT AS visit_month, day(visit_date)::INT AS visit_day
FROM {observations}
WHERE lat_dd IS NOT NULL
