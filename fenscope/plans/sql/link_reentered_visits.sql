-- All pairs of rows at one time, compared cell by cell.
WITH RECURSIVE filled AS (
    SELECT * EXCLUDE (received_ts, visit_date, scores, total) REPLACE (
        coalesce(chara, 0) AS chara, coalesce(ceratophyllum, 0) AS ceratophyllum,
        coalesce(hydrilla, 0) AS hydrilla, coalesce(najas_guadalupensis, 0) AS najas_guadalupensis,
        coalesce(najas_marina, 0) AS najas_marina, coalesce(potamogeton, 0) AS potamogeton,
        coalesce(vallisneria, 0) AS vallisneria, coalesce(utricularia, 0) AS utricularia)
    FROM {visited}),
entries AS (
    SELECT row_id, visit_ts, list(name ORDER BY name) AS names,
           list(IF(content = '=-0.0', '=0.0', content) ORDER BY name) AS cells
    FROM (SELECT row_id, visit_ts, coalesce('=' || COLUMNS(* EXCLUDE (row_id, visit_ts))::VARCHAR, '') FROM filled)
    UNPIVOT (content FOR name IN (COLUMNS(* EXCLUDE (row_id, visit_ts))))
    GROUP BY row_id, visit_ts),
pairs AS (
    SELECT a.row_id, b.row_id AS visit_id,
           [c[1] FOR c IN list_zip(a.names, a.cells, b.cells) IF c[2] <> c[3]] AS differing
    FROM entries a JOIN entries b ON a.visit_ts IS NOT DISTINCT FROM b.visit_ts),
links AS (SELECT row_id AS a, visit_id AS b FROM pairs WHERE len(differing) <= 1),
reached(row_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT b, origin FROM reached JOIN links ON a = row_id),
grouped AS (SELECT row_id, min(origin) AS visit_id FROM reached GROUP BY row_id)
SELECT row_id, visit_id, count(*) OVER (PARTITION BY visit_id) AS n_entries,
       coalesce(array_to_string(differing, ','), '') AS differing_columns
FROM grouped JOIN pairs USING (row_id, visit_id)
