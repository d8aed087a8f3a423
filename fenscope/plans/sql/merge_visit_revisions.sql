SELECT row_id, revision_id, visit_ts, site, region, survey_number, lat_dd, long_dd, sav_status, chara,
       ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
FROM (FROM site_visits UNION ALL BY NAME FROM visit_revisions)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_ts DESC NULLS LAST, revision_id DESC) = 1
    AND change_kind IS DISTINCT FROM 'delete'
