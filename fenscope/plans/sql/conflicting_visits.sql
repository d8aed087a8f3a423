SELECT first_row_id, species, region, survey_number, site, n_rows, min_cover, max_cover
FROM (SELECT * EXCLUDE (row_id, visit_ts, received_ts, scores, total, cover, present, chara, ceratophyllum,
                        hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia),
             min(row_id) AS first_row_id, count(*) AS n_rows,
             min(coalesce(cover, 0)) AS min_cover, max(coalesce(cover, 0)) AS max_cover
      FROM {observations}
      GROUP BY ALL)
WHERE min_cover <> max_cover
