SELECT row_id, region, site, survey_number, visit_date, water_year, season, cell, lat_dd AS lat,
       long_dd AS lon, chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton,
       vallisneria, utricularia
FROM {visited}
