-- Every stray row against every row that was filed at home in the same outline on the same day.
-- DuckDB counts edits in bytes, so each pair's characters are first given one byte each.
WITH placed AS (
    SELECT inside.*, visit_date FROM {visits_in_outlines} inside JOIN {visited} USING (row_id)
    WHERE outline_name IS NOT NULL AND visit_date IS NOT NULL),
strays AS (
    SELECT *, count(DISTINCT visit_date) OVER (PARTITION BY region, outline_name) AS n_days
    FROM placed WHERE row_id NOT IN (SELECT row_id FROM placed WHERE is_own)),
candidates AS (
    SELECT s.row_id, visit_date, s.region, w.region AS proposed_region, n_days, count(*) AS witnesses
    FROM strays s JOIN placed w USING (outline_name, visit_date) WHERE w.is_own GROUP BY ALL),
spelt AS (
    SELECT *, [regexp_extract_all(
                   translate(trim(n, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '(?s).')
               FOR n IN [coalesce(region, ''), proposed_region]] AS letters
    FROM candidates),
compared AS (
    SELECT *, [coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN n], ''), '') FOR n IN letters] AS bytes
    FROM (SELECT *, list_distinct(flatten(letters)) AS alphabet FROM spelt))
SELECT row_id, visit_date, region, count(*) OVER (PARTITION BY row_id) AS n_candidates, proposed_region,
       IF(region IS NULL, NULL, levenshtein(bytes[1], bytes[2]))::INT AS distance, witnesses,
       CASE WHEN region IS NULL THEN 'missing'
            WHEN listed.display_name IS NULL AND distance <= 2 THEN 'misspelt' ELSE 'misfiled' END AS finding,
       n_candidates = 1 AND (region IS NULL OR distance = 0 OR n_days = 1) AS sure
FROM compared LEFT JOIN {current_entries} listed USING (region)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, witnesses DESC, proposed_region) = 1
