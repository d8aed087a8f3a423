SELECT row_id, visit_date, site, region, cell,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           region, '_', ' C'), 'A1', 'A-1'), 'A2', 'A-2'), 'A34', 'A-34'), 'A5', 'A-56') AS cell_name,
       survey_number, lat_dd, long_dd, water_year, season, sav_status, chara, ceratophyllum, hydrilla,
       najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
FROM {visited}
