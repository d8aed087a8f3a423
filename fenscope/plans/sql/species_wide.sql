SELECT region, survey_number, site, filled[1] AS chara, filled[2] AS ceratophyllum, filled[3] AS hydrilla,
       filled[4] AS najas_guadalupensis, filled[5] AS najas_marina, filled[6] AS potamogeton,
       filled[7] AS vallisneria, filled[8] AS utricularia, n_visits, (list_sum(filled) > 0)::INT AS present
FROM (SELECT region, survey_number, site, [coalesce(s, 0) FOR s IN scores] AS filled, count(*) AS n_visits
      FROM {visited}
      WHERE region IS NOT NULL AND site IS NOT NULL AND survey_number IS NOT NULL
      GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY region, survey_number, site) = 1
