-- Every unmatched name against every known one. DuckDB counts edits in bytes, so each pair's characters are
-- first given one byte each.
WITH names AS (
    SELECT kind, name, count(*) AS n_rows
    FROM (SELECT 'region' AS kind, region AS name FROM site_visits
          UNION ALL SELECT 'outline', trim(outline_name, ' ') FROM region_catalog)
    WHERE name IS NOT NULL GROUP BY ALL),
known AS (
    SELECT 'region' AS kind, region AS name FROM region_catalog WHERE region IS NOT NULL
    UNION SELECT 'outline', outline_name FROM outline_points),
unmatched AS (FROM names ANTI JOIN known USING (kind, name)),
pairs AS (
    SELECT kind, u.name, k.name AS candidate,
           [translate(trim(n, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            FOR n IN [u.name, k.name]] AS spelt
    FROM unmatched u JOIN known k USING (kind)),
coded AS (
    SELECT *, [array_to_string([chr(list_position(alphabet, c)) FOR c IN regexp_extract_all(n, '(?s).')], '')
               FOR n IN spelt] AS bytes
    FROM (SELECT *, list_distinct(regexp_extract_all(spelt[1] || spelt[2], '(?s).')) AS alphabet FROM pairs)),
nearest AS (
    SELECT kind, name, candidate, levenshtein(coalesce(bytes[1], ''), coalesce(bytes[2], ''))::INT AS distance
    FROM coded
    QUALIFY distance <= 2 AND distance = min(distance) OVER (PARTITION BY kind, name))
SELECT kind, name, candidate, distance, n_rows FROM unmatched LEFT JOIN nearest USING (kind, name)
