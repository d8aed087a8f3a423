WITH filled AS (
    SELECT * EXCLUDE (visit_ts, received_ts, scores, total) REPLACE (
        coalesce(chara, 0) AS chara, coalesce(ceratophyllum, 0) AS ceratophyllum,
        coalesce(hydrilla, 0) AS hydrilla, coalesce(najas_guadalupensis, 0) AS najas_guadalupensis,
        coalesce(najas_marina, 0) AS najas_marina, coalesce(potamogeton, 0) AS potamogeton,
        coalesce(vallisneria, 0) AS vallisneria, coalesce(utricularia, 0) AS utricularia)
    FROM {visited})
SELECT first_row AS row_id, n_copies, region, survey_number, site, visit_date, chara, ceratophyllum,
       hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria, utricularia
FROM (SELECT * EXCLUDE (row_id), min(row_id) AS first_row, count(*) AS n_copies FROM filled GROUP BY ALL)
